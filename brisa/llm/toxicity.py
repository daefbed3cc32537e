"""Toxicity scores learned by weak supervision.

Terms that mark toxic documents are found in labelled rows; each becomes a voter
that speaks up when a text holds the term, next to voters for patterns such as
repeated hits. A generative model estimates how often each voter speaks up in
either class and how far voters repeat one another, and gives every training row
a posterior label. A linear classifier trained on the posteriors scores texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.blocks import TextBlock, run_starts, text_blocks, words_of
from brisa.llm.tables import documents, kept
from brisa.sources.tables import table_path

TRAINING_ROWS = 20_000     # labelled rows that the model is fitted on, picked by a hash of doc_id
CANDIDATE_TERMS = 65_536   # terms looked at: the most frequent ones of toxic training rows
COMPETING_TERMS = 8_192    # of those, the ones that rarely occur in clean rows
MOST_TERMS = 256
STEMS = (4, 5, 6, 7, 8)          # a term is a whole word or its first bytes
THRESHOLD = 0.3


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) of every word and word beginning in a block."""
    words = words_of(block)
    row = np.repeat(np.arange(len(block)), np.diff(words.first))
    rows, terms = [row], [words.hash]
    for length in STEMS:
        longer = words.end - words.start > length
        rows.append(row[longer])
        terms.append(words.ranges(words.start[longer], words.start[longer] + length))
    return np.concatenate(rows), np.concatenate(terms)


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of rows that hold each term, within a block."""
    for block in text_blocks(batches):
        row, term = _terms(block)
        order = np.lexsort((row, term))
        order = order[run_starts(term[order], row[order])]
        found, held = np.unique(term[order], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(held)], ["term", "held"])


def _hits(known: np.ndarray):
    """Per row the known terms that it holds, as positions in ``known`` (sorted), with the number of times."""

    def hits(block: TextBlock):
        row, term = _terms(block)
        at = np.minimum(np.searchsorted(known, term), len(known) - 1)
        found = known[at] == term
        pair, times = np.unique(row[found] * len(known) + at[found], return_counts=True)
        return pair // len(known), pair % len(known), times

    return hits


def _hit_rows(known: np.ndarray):
    found = _hits(known)

    def rows(batches):
        for block in text_blocks(batches):
            row, at, _ = found(block)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id").take(pa.array(row)), block.rows.column("toxic").take(pa.array(row)),
                 pa.array(at)], ["doc_id", "toxic", "at"])

    return rows


def _cover(doc: np.ndarray, at: np.ndarray, terms: int, least: int) -> np.ndarray:
    """Few terms that together occur in most of the listed rows, each in at least ``least`` that the others miss.

    Taking terms only for rows that no chosen term covers passes over words that
    merely come along in copies of one toxic text.
    """
    _, doc = np.unique(doc, return_inverse=True)
    held = np.bincount(at, minlength=terms)
    chosen, open_ = [], np.ones(len(doc), bool)
    while len(chosen) < MOST_TERMS:
        gain = np.bincount(at[open_], minlength=terms)
        best = int(np.lexsort((held, gain))[-1])
        if gain[best] < least:
            break
        chosen.append(best)
        open_ &= ~np.isin(doc, doc[at == best])
    return np.sort(np.array(chosen, np.int64))


def _votes(row: np.ndarray, at: np.ndarray, times: np.ndarray, rows: int, terms: int) -> np.ndarray:
    """One column for each term, then the patterns: any hit, several hits, several different terms."""
    votes = np.zeros((rows, terms + 3), np.float32)
    votes[row, at] = 1
    total = np.bincount(row, times, rows)
    votes[:, terms] = total > 0
    votes[:, terms + 1] = total > 1
    votes[:, terms + 2] = np.bincount(row, minlength=rows) > 1
    return votes


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of the positive class for each row of 0/1 votes, by expectation maximisation.

    ``given`` holds human labels, one more voter that also names the classes. A
    voter's evidence is divided by the sum of its correlations with all voters
    within the classes, so that voters which repeat one another count once.
    """
    votes = np.column_stack([votes, given]).astype(float)
    label = np.clip(given.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        evidence = np.zeros(len(votes))
        rate, within = [], np.zeros((votes.shape[1],) * 2)
        for weight in (1 - label, label):
            mean = (weight @ votes + 0.1) / (weight.sum() + 0.2)
            away = votes - mean
            within += (away * weight[:, None]).T @ away / len(votes)
            rate.append(mean)
        spread = np.sqrt(np.diag(within)) + 1e-9
        repeats = np.maximum(within / np.outer(spread, spread), 0).sum(axis=1)
        repeats[-1] = 1
        for vote, part in ((votes, np.log(rate[1] / rate[0])), (1 - votes, np.log((1 - rate[1]) / (1 - rate[0])))):
            evidence += vote @ (part / np.maximum(repeats, 1))
        prior = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        new = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(new - label).max() < 1e-4:
            break
        label = new
    return label


def _linear(votes: np.ndarray, label: np.ndarray, penalty: float = 0.5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    weights, keep = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    keep[-1] = 1e-3
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (guess - label) + keep * weights
        curve = (x * (guess * (1 - guess))[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    """Hashes of the chosen terms (sorted) with the weights of all voters."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of every row; a null text counts as empty."""
        model = self

        def score(batches):
            hits = _hits(model.terms) if len(model.terms) else None
            for block in text_blocks(batches):
                row, at, times = hits(block) if hits else (np.zeros(0, np.int64),) * 3
                votes = _votes(row, at, times, len(block), len(model.terms))
                value = 1 / (1 + np.exp(-(votes @ model.weights + model.bias)))
                yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(value, pa.float64())],
                                                 ["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """The rows of ``docs`` that score below ``threshold``, with all columns."""
        model = self

        def accept(batches):
            hits = _hits(model.terms) if len(model.terms) else None
            for block in text_blocks(batches):
                row, at, times = hits(block) if hits else (np.zeros(0, np.int64),) * 3
                votes = _votes(row, at, times, len(block), len(model.terms))
                value = 1 / (1 + np.exp(-(votes @ model.weights + model.bias)))
                yield block.rows.filter(pa.array(value < threshold))

        return docs.mapInArrow(accept, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1; null labels and unknown documents are ignored).

    At most TRAINING_ROWS labelled rows are read; without any toxic ones the model
    scores every text alike, near 0.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # At most TRAINING_ROWS short rows are sent to the scan of the documents.
    rows = kept(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity_rows")
    number = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    frequent = (rows.where("toxic = 1").select("text").mapInArrow(_term_rows, "term long, held long")
                .groupBy("term").agg(F.sum("held").alias("held")).where("held > 1")
                .orderBy(F.desc("held"), "term").limit(CANDIDATE_TERMS).toPandas())
    known, toxic = frequent["term"].to_numpy(np.int64).view(np.uint64), frequent["held"].to_numpy(float)
    order = np.argsort(known)
    known, toxic = known[order], toxic[order]
    terms = known[:0]
    if len(known):
        fields = "doc_id long, toxic int, at long"
        held = rows.where("toxic = 0").mapInArrow(_hit_rows(known), fields).groupBy("at").count().toPandas()
        clean = np.zeros(len(known))
        clean[held["at"].to_numpy(np.int64)] = held["count"]
        precise = toxic / number.get(1, 1) > 20 * (clean + 0.2) / max(number.get(0, 0), 1)
        # Of the precise terms, the most frequent ones compete for the toxic rows.
        known = np.sort(known[np.lexsort((known, -toxic * precise))[: min(COMPETING_TERMS, int(precise.sum()))]])
    if len(known):
        pairs = rows.where("toxic = 1").mapInArrow(_hit_rows(known), fields).select("doc_id", "at").toPandas()
        terms = known[_cover(pairs["doc_id"].to_numpy(), pairs["at"].to_numpy(np.int64), len(known),
                             max(2, number.get(1, 0) // 500))]
    if not len(terms):
        return ToxicityModel(terms, np.zeros(3), -5.0)

    def vote(batches):
        hits = _hits(terms)
        for block in text_blocks(batches):
            votes = _votes(*hits(block), len(block), len(terms))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("toxic"), pa.array([v.tobytes() for v in votes.astype(np.uint8)], pa.binary())],
                ["toxic", "votes"])

    cast = rows.mapInArrow(vote, "toxic int, votes binary").groupBy("toxic", "votes").count().toPandas()
    cast = cast.sort_values(["toxic", "votes"]).loc[lambda t: t.index.repeat(t["count"])]
    votes = np.frombuffer(b"".join(cast["votes"]), np.uint8).reshape(len(cast), -1)
    weights, bias = _linear(votes, posterior_labels(votes, cast["toxic"].to_numpy()))
    return ToxicityModel(terms, weights, bias)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_scores(spark, base_dir: str) -> DataFrame:
    """All documents scored by a model of their labels outside the held-out quarter."""
    docs = documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~held_out())
    return fit_toxicity(docs, labels).score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
