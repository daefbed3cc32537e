"""Ranked lexical search with hashed sketches of each document's strongest terms.

A sketch folds the terms of a document into a row of cells by hash and keeps the
highest count of each cell. It does not depend on the queries or the rest of the
corpus. Looking up a query's terms gives a score that the document cannot exceed,
so only documents whose bound reaches the score of the best ones found so far are
scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.blocks import TextBlock, Words, run_starts, text_blocks, words_of
from brisa.llm.tables import bounded, documents, kept
from brisa.sources.tables import read_table

# Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
CELLS_PER_TERM = 16        # at least
HASHES = 3                 # cells of each term; the lowest one counts, so other terms rarely feign it
SCALE = 1_000_000_000
ENDLESS = -1               # stands for a count that a sketch can't tell
FIRST_LOOK = 50            # best bounds of each query that are scored first, at least as many as results


def terms_of(block: TextBlock) -> Words:
    return words_of(block, IS_TERM)


def term_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term hash, occurrences) of the distinct terms of each row, in order of rows."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    order = np.lexsort((words.hash, row))
    row, term = row[order], words.hash[order]
    first = run_starts(row, term) if len(row) else np.zeros(0, np.int64)
    return row[first], term[first], np.diff(first, append=len(row))


@dataclass
class Queries:
    """Terms of all queries: distinct ones by hash, and for each query the places of its terms there."""

    ids: list
    terms: np.ndarray
    places: np.ndarray
    first: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> "Queries":
        found: list[np.ndarray] = []
        rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        for block in text_blocks([rows]):
            row, term, _ = term_counts(terms_of(block))
            found += np.split(term, np.searchsorted(row, np.arange(1, len(block))))
        terms, places = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
        return cls(ids, terms, places, np.cumsum([0, *map(len, found)]))

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Place of each term, -1 if no query has it."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def damping(self, sizes: np.ndarray) -> np.ndarray:
        """What the length of a document adds below the line, for documents of these numbers of terms."""
        return 50 + 50 * sizes * self.documents // max(self.words, 1)

    def scores(self, n: int, row: np.ndarray, place: np.ndarray, count: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Documents x queries, from the occurrences of distinct query terms in ``n`` documents of these sizes.

        A term earns a share of its weight that grows with its count; a count of ``ENDLESS`` earns all of it.
        """
        share = np.where(count == ENDLESS, SCALE // 1000, SCALE * count // (1000 * count + 20 * self.damping(sizes)[row]))
        earned = np.zeros((len(self.terms), n), np.int64)
        earned[place, row] = share * self.weights[place]
        out = np.zeros((len(self.ids), n), np.int64)
        some = np.flatnonzero(np.diff(self.first))
        if len(some):
            out[some] = np.add.reduceat(earned[self.places], self.first[some], axis=0)
        return out.T


def _statistics(docs: DataFrame, queries: Queries) -> Queries:
    """Add the numbers of documents and terms, and the weight of each query term by its document frequency."""
    sent = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value.terms) + 2, np.int64)
        for block in text_blocks(batches):
            words = terms_of(block)
            total[-2:] += [np.count_nonzero(np.diff(words.first)), len(words.hash)]
            at = sent.value.find(words.hash)
            row = np.repeat(np.arange(len(block)), np.diff(words.first))[at >= 0]
            pairs = np.unique(row * len(total) + at[at >= 0])
            total += np.bincount(pairs % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["place", "n"])

    counts = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(len(queries.terms) + 2, np.int64)
    for place, n in counts.collect():              # one row for each term of the queries
        total[place] = n
    n_docs = int(total[-2])
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in total[:-2]]
    return Queries(queries.ids, queries.terms, queries.places, queries.first, np.array(weights, np.int64), n_docs, int(total[-1]))


def sketches(docs: DataFrame) -> DataFrame:
    """One sketch for each document that has terms: doc_id, n_terms (repeats counted) and cells.

    A term has several cells. A cell holds the highest count among its terms; 255 stands for 255 or more. The
    number of cells is a power of two that follows the number of distinct terms.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = terms_of(block)
            row, term, count = term_counts(words)
            distinct = np.bincount(row, minlength=len(block))
            cells = 1 << np.ceil(np.log2(np.maximum(distinct * CELLS_PER_TERM, 64))).astype(np.int64)
            cells[distinct == 0] = 0
            begin = np.concatenate([[0], np.cumsum(cells)])
            data = np.zeros(begin[-1], np.uint8)
            held = np.minimum(count, 255).astype(np.uint8)
            for turn in range(HASHES):
                np.maximum.at(data, begin[row] + _cell(term, cells[row], turn), held)
            binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(begin), pa.py_buffer(data)])
            rows = pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(np.diff(words.first)), binary.cast(pa.binary())],
                                              ["doc_id", "n_terms", "cells"])
            yield rows.filter(pa.array(distinct > 0))

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_terms long, cells binary")


def _cell(terms: np.ndarray, cells: np.ndarray, turn: int) -> np.ndarray:
    return (terms >> np.uint64(21 * turn)).astype(np.int64) & (cells - 1)


class Best:
    """The highest-scoring documents of each query so far, and the score that others must reach."""

    def __init__(self, least: np.ndarray, most: int, score: str):
        self._least, self._most, self._score = np.maximum(least, 1), most, score
        self.rows: pa.Table | None = None

    def add(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        row, query = np.nonzero(scores >= self._least)
        found = pa.table({"query": query.astype(np.int32), "doc_id": doc_ids.take(pa.array(row)), self._score: scores[row, query]})
        found = found if self.rows is None else pa.concat_tables([self.rows, found])
        found = found.sort_by([("query", "ascending"), (self._score, "descending"), ("doc_id", "ascending")])
        query = found.column("query").to_numpy()
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.rows = found.filter(pa.array(place < self._most))
        last = place == self._most - 1
        self._least[query[last]] = found.column(self._score).to_numpy()[last]

    def batches(self) -> list[pa.RecordBatch]:
        return [] if self.rows is None else self.rows.combine_chunks().to_batches()


def _parts(rows: int, queries: Queries) -> Iterator[slice]:
    """Slices of rows for which a table of all query terms stays small."""
    step = max(1, 2_000_000 // max(len(queries.places), 1))
    return (slice(low, min(low + step, rows)) for low in range(0, rows, step))


def _bounds(stored: DataFrame, queries: Queries, least: np.ndarray | None = None) -> DataFrame:
    """doc_id of the documents that may score above 0 and at least ``least`` for some query.

    Without ``least``, (query, doc_id, bound) of the highest bounds that each task finds.
    """
    sent = stored.sparkSession.sparkContext.broadcast((queries, least))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = sent.value
        best = Best(np.zeros(len(queries.ids), np.int64), FIRST_LOOK, "bound")
        for block in text_blocks(batches, "cells"):
            for part in _parts(len(block), queries):
                begin, doc_ids = block.offsets[part], block.rows.column("doc_id")[part]
                cells = block.offsets[1:][part] - begin
                row, place = np.nonzero(block.data[begin[:, None] + _cell(queries.terms, cells[:, None], 0)])
                count = np.minimum.reduce([block.data[begin[row] + _cell(queries.terms[place], cells[row], turn)]
                                           for turn in range(HASHES)]).astype(np.int64)
                count[count == 255] = ENDLESS
                met = count != 0
                bound = queries.scores(len(begin), row[met], place[met], count[met], block.rows.column("n_terms")[part].to_numpy())
                if least is None:
                    best.add(doc_ids, bound)
                else:
                    reaching = pa.array((bound >= np.maximum(least, 1)).any(axis=1))
                    yield pa.RecordBatch.from_arrays([doc_ids.filter(reaching)], ["doc_id"])
        if least is None:
            yield from best.batches()

    return stored.mapInArrow(look_up, "query int, doc_id long, bound long" if least is None else "doc_id long")


def _exact(docs: DataFrame, wanted: DataFrame, queries: Queries, least: np.ndarray, most: int) -> DataFrame:
    """(query, doc_id, score) of the wanted documents that reach ``least``; the best ``most`` of each task."""
    sent = docs.sparkSession.sparkContext.broadcast((queries, least))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = sent.value
        best = Best(least, most, "score")
        for block in text_blocks(batches):
            words = terms_of(block)
            row, term, count = term_counts(words)
            at = queries.find(term)
            row, at, count = row[at >= 0], at[at >= 0], count[at >= 0]
            sizes = np.diff(words.first)
            for part in _parts(len(block), queries):
                own = slice(*np.searchsorted(row, [part.start, part.stop]))
                best.add(block.rows.column("doc_id")[part],
                         queries.scores(part.stop - part.start, row[own] - part.start, at[own], count[own], sizes[part]))
        yield from best.batches()

    chosen = bounded(kept(wanted.select("doc_id").distinct(), "search_candidates"))
    return docs.join(chosen, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        score, "query int, doc_id long, score long")


def _ranked(found: DataFrame, score: str, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(score), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(docs: DataFrame, queries: Queries, most: int = 50, stored: DataFrame | None = None) -> DataFrame:
    """The ``most`` highest-scoring documents of each query, exactly.

    ``docs`` has doc_id and text; documents without doc_id take no part, those without
    terms have no score, and rows that share a doc_id are documents of their own.
    ``stored`` are the :func:`sketches` of the same documents, made anew by default.
    A score sums each term's weight times its damped count in the document.

    Returns query (place in ``queries``), rank from 1, doc_id and score, all scores
    above 0; equal scores are ranked by doc_id.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = _statistics(docs, queries)
    stored = kept(sketches(docs), "sketches") if stored is None else stored
    none = np.zeros(len(queries.ids), np.int64)
    first = _ranked(_bounds(stored, queries), "bound", max(most, FIRST_LOOK))
    # The lowest of enough exact scores: no document with a lower bound can be among the best.
    reached = _ranked(_exact(docs, first, queries, none, most), "score", most).where(F.col("rank") == most)
    least = none.copy()
    for query, score in reached.select("query", "score").collect():          # one row for each query
        least[query] = score
    rest = _bounds(stored, queries, least)
    return _ranked(_exact(docs, rest, queries, least, most), "score", most).select("query", "rank", "doc_id", "score")


def benchmark_matches(spark, base_dir: str) -> DataFrame:
    """The 50 documents that score highest for the text of each benchmark item."""
    items = read_table(spark, base_dir, "benchmark").select("item_id", "text").collect()     # a fixed set of short texts
    queries = Queries.of([r.item_id for r in items], [r.text for r in items])
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return search(documents(spark, base_dir), queries).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
