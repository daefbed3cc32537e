"""Phrases whose words occur together more often than apart, for each language.

Only frequent words and pairs can be part of a frequent phrase. Words that are
frequent get ids, runs of ids are counted in quotient filters inside the tasks, and
the filters are merged shard by shard. Scores follow from the counts of a phrase
and its parts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.bit_sets import bit_set
from brisa.llm.bit_sets import held as held_in
from brisa.llm.blocks import TextBlock, complete_runs, mix, ranges, text_blocks, words_of
from brisa.llm.quotient_filter import SCHEMA, QuotientFilter, as_batch
from brisa.llm.tables import bounded, documents, kept

MOST_WORDS = 4
KNOWN_WORDS = 4_000_000    # frequent words with ids, 8 bytes each in every task; phrases with others are counted as texts
SHARD_WORDS = 1 << 21      # words of the corpus for each shard of the merged filters
HELD = 1 << 21             # counters that a task holds before it passes them on

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IS_WORD = ~IS_BREAK
IS_WORD[[0x20, 0x09]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class PhraseBlock:
    """Words of a block: key by language and spelling, piece of text that holds them, language."""

    def __init__(self, block: TextBlock):
        words = words_of(block, IS_WORD)
        self.row = np.repeat(np.arange(len(block)), np.diff(words.first))
        self.piece = np.cumsum(IS_BREAK[block.data])[words.start] + self.row if len(words.start) else self.row
        langs = block.rows.column("lang").dictionary_encode()
        self.names = langs.dictionary.to_pylist()
        salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in self.names], np.uint64)
        self.lang = langs.indices.to_numpy()[self.row]
        self.key = mix(words.hash ^ salts[self.lang])
        self._block, self._words = block, words

    def spelled(self, words: np.ndarray) -> pa.Array:
        """The lower-cased texts of some words."""
        start = self._words.start[words]
        sizes = self._words.end[words] - start
        data = LOWER[self._block.data[ranges(start, sizes)[1]]]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data))


def _word_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, word, key, n) of the words that occur at least ``least`` times; a null word has all words of its language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = PhraseBlock(block)
            key, first, n = np.unique(words.key, return_index=True, return_counts=True)
            names = pa.array(words.names, pa.string())
            total = np.bincount(words.lang, minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([names.take(pa.array(words.lang[first])), names]),
                 pa.concat_arrays([words.spelled(first), pa.nulls(len(names), pa.string())]),
                 pa.array(np.concatenate([key, np.zeros(len(names), np.uint64)]).view(np.int64)),
                 pa.array(np.concatenate([n, total]))], ["lang", "word", "key", "n"])

    counts = docs.mapInArrow(count, "lang string, word string, key long, n long")
    return counts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull())


def _ids(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Ids from 1 of words by their place among the sorted ``known`` keys, 0 for others."""
    if not len(known):
        return np.zeros(len(keys), np.uint64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at + 1, 0).astype(np.uint64)


def _count_runs(docs: DataFrame, sizes: tuple[int, ...], known: np.ndarray, pairs: np.ndarray | None, least: int, bits: int) -> DataFrame:
    """(key1 .. key4, pair, n) of frequent runs of known words; with ``pairs``, of those whose pairs are all in it."""
    sent = docs.sparkSession.sparkContext.broadcast((known, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, pairs), held = sent.value, []
        for block in text_blocks(batches):
            words = PhraseBlock(block)
            word = _ids(words.key, known)
            pair = word[:-1] << np.uint64(32) | word[1:]
            linked = (words.piece[:-1] == words.piece[1:]) & (word[:-1] > 0) & (word[1:] > 0)
            if pairs is not None:
                linked &= held_in(pairs, pair)
            for size in sizes:
                runs = max(len(word) - size + 1, 0)
                first = np.flatnonzero(np.logical_and.reduce([linked[k: k + runs] for k in range(size - 1)])) if runs else np.zeros(0, int)
                low = np.zeros(len(first), np.uint64) if size == 2 else \
                    word[first + 2] << np.uint64(32) if size == 3 else pair[first + 2]
                held.append(QuotientFilter.counting(pair[first], low))
            if sum(map(len, held)) > HELD:
                held = [QuotientFilter.merged(held)]
                if len(held[0]) > HELD // 2:
                    yield as_batch(list(held.pop().shards(bits)))
        if held and (rows := list(QuotientFilter.merged(held).shards(bits))):
            yield as_batch(rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.concatenate([np.zeros(1, np.uint64), sent.value[0]]).view(np.int64)
        half = np.uint64(32)
        for shard in complete_runs(batches, "shard"):
            rows = zip(*(column.to_pylist() for column in shard.columns))
            total = QuotientFilter.merged([QuotientFilter.from_row(bits, *row) for row in rows])
            high, low = total.keys()
            often = total.count >= least
            high, low = high[often], low[often]
            ids = [high >> half, high & np.uint64(0xFFFFFFFF), low >> half, low & np.uint64(0xFFFFFFFF)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(known[i.astype(np.int64)]) for i in ids), pa.array(high.view(np.int64)), pa.array(total.count[often])],
                ["key1", "key2", "key3", "key4", "pair", "n"])

    return (docs.mapInArrow(count, SCHEMA).repartition(1 << bits, "shard").sortWithinPartitions("shard")
            .mapInArrow(merge, "key1 long, key2 long, key3 long, key4 long, pair long, n long"))


def _spelled(runs: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """(lang, words, n) of runs of ``size`` words from their keys."""
    for k in range(1, size + 1):
        own = words.select(F.col("key").alias(f"key{k}"), F.col("word").alias(f"word{k}"), *(["lang"] if k == 1 else []))
        runs = runs.join(own, f"key{k}")
    return runs.select("lang", F.array(*(f"word{k}" for k in range(1, size + 1))).alias("words"), "n")


def _with_other_words(docs: DataFrame, known: np.ndarray, least: int) -> DataFrame:
    """(lang, words, n) of the frequent runs that hold a word without id, counted as texts."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = PhraseBlock(block)
            other = _ids(words.key, sent.value) == 0
            texts = words.spelled(np.arange(len(other))).to_pylist()
            found: Counter = Counter()
            for size in range(2, MOST_WORDS + 1):
                runs = max(len(other) - size + 1, 0)
                some = np.logical_or.reduce([other[k: k + runs] for k in range(size)])
                for i in np.flatnonzero(some & (words.piece[:runs] == words.piece[size - 1:][:runs])).tolist():
                    found[words.names[words.lang[i]], tuple(texts[i: i + size])] += 1
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.string()),
                                              pa.array([k[1] for k in found], pa.list_(pa.string())),
                                              pa.array(list(found.values()), pa.int64())], ["lang", "words", "n"])

    return (docs.mapInArrow(count, "lang string, words array<string>, n long").groupBy("lang", "words")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_phrases(docs: DataFrame, least: int = 30, known_words: int = KNOWN_WORDS) -> tuple[DataFrame, DataFrame]:
    """Runs of 1 to 4 words within a piece of text that occur at least ``least`` times, overlaps included.

    ``docs`` has text (null: empty) and lang (null: ``und``). Pieces end at
    ``. , ; : ! ?`` and line breaks, words at blanks; A-Z are lower-cased. Returns
    (lang, words, n), and (lang, n) with all words of each language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = kept(_word_counts(docs, least), "phrase_words")
    totals, words = counted.where("word is null").select("lang", "n"), counted.where("word is not null")
    n_words, occurrences = words.count(), totals.agg(F.sum("n")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(occurrences / SHARD_WORDS, 1))))
    keys = words.orderBy(F.desc("n"), "key").limit(known_words).select("key").toArrow().column("key").to_numpy()
    known, times = np.unique(keys.view(np.uint64), return_counts=True)
    known = known[times == 1]
    named = bounded(words.select("lang", "word", "key"), n_words)

    pairs = kept(_count_runs(docs, (2,), known, None, least, bits), "phrase_pairs")
    longer = kept(_count_runs(docs, (3, 4), known, bit_set(pairs, "pair"), least, bits), "phrase_runs")
    found = [words.select("lang", F.array("word").alias("words"), "n"), _spelled(pairs, named, 2),
             _spelled(longer.where("key4 = 0"), named, 3), _spelled(longer.where("key4 != 0"), named, 4)]
    if len(known) < n_words:
        found.append(_with_other_words(docs, known, least))
    return kept(reduce(DataFrame.unionByName, found), "phrases"), totals


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, known_words: int = KNOWN_WORDS) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 4 words of each language.

    A phrase that occurs ``a`` times is cut into a first part and a rest, which occur
    ``l`` and ``r`` times by themselves; 2,000,000 a / (l + r) at the weakest cut is its
    score. A phrase that lies in a longer one at least 80 % as frequent is left out.
    ``docs`` is as in :func:`frequent_phrases`; an empty table gives no rows.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    phrases, totals = frequent_phrases(docs, least, known_words)
    text = lambda part: F.array_join(part, " ")
    counts = phrases.select("lang", text("words").alias("part"), "n")
    size = F.size("words")
    cut = (phrases.where(size > 1)
           .select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
           .select("lang", text("words").alias("phrase"), "a", "k", text(F.slice("words", 1, F.col("k"))).alias("head"),
                   text(F.slice("words", F.col("k") + 1, size)).alias("tail")))
    cut = (cut.join(counts.select("lang", F.col("part").alias("head"), F.col("n").alias("l")), ["lang", "head"])
           .join(counts.select("lang", F.col("part").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]))
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = (cut.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: text(F.slice("words", i, n)))))
    around = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    left = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around").cast("decimal(20, 0)") < 80 * F.col("a").cast("decimal(20, 0)"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(documents(spark, base_dir))
