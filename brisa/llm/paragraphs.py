"""Repeated passages and near-duplicate paragraphs.

Paragraphs are the lines of a text and, as many texts have no line breaks, also
parts that begin where the text itself says so: at words whose pair with the word
before hashes lower than all pairs nearby. Both are long enough to stay similar
when an inner word changes, and MinHash bands find those that do.

Passages copied into the middle of other texts are found by windows of 16 words.
Of each 16 consecutive windows of a text the one with the least hash is listed, so
a run of 31 words has the same listed windows wherever it stands. No end of a
shared run is farther than 15 words from a listed window, and equal windows are
extended by the words around them that are equal too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.bit_sets import bit_set, held
from brisa.llm.blocks import TextBlock, Words, mix, powers, shingles, sliding_least, text_blocks, words_of
from brisa.llm.components import connected_components
from brisa.llm.ngram_join import LIST_MEMBERS, _verify
from brisa.llm.tables import discard, documents, free_shuffles, kept

LENGTH = 16                # words of a window, and of the shortest line that counts as a paragraph
PART = 50                  # least words of a part; one changed word leaves 41 of 51 shingles
SHINGLE = 5
BAND_ROWS = 4
TILE_BYTES = 8_000_000     # text of the paragraphs that are compared in one tile
_SETS = pa.schema([("doc_id", pa.int64()), ("tile", pa.int64()), ("tokens", pa.binary())])


def tune_bands(similarity: float, recall: float, rows: int = BAND_ROWS) -> tuple[int, int]:
    """(bands, rows): the fewest bands of so many rows that find pairs of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows


def _word_ranges(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range of words."""
    up, down = powers(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, word after the last, hash) of the listed windows; a shorter text is one as a whole."""
    n = len(words.hash)
    begin = np.arange(n)
    row = np.searchsorted(words.first, begin, "right") - 1
    end = np.minimum(begin + LENGTH, words.first[row + 1])
    content = _word_ranges(words.hash, begin, end)
    # Fewer than LENGTH words before the end of a text no window begins, so no 16 neighbours lie in two texts.
    rank = np.full(n + 2 * (LENGTH - 1), np.iinfo(np.uint64).max, np.uint64)
    rank[LENGTH - 1: LENGTH - 1 + n] = np.where(end - begin == LENGTH, content, rank[0])
    least = sliding_least(rank, LENGTH)
    listed = (~sliding_least(~least, LENGTH) == content) & (end - begin == LENGTH) | (begin == words.first[row])
    return begin[listed], end[listed], content[listed]


def _paragraphs(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word, word after the last) of all lines and parts."""
    n, first = len(words.hash), words.first
    line = np.cumsum(block.data == 10)[words.start]
    lines = np.union1d(first[:-1], np.flatnonzero(np.diff(line)) + 1)
    reach = PART - 1
    pairs = np.full(n + 2 * reach, np.iinfo(np.uint64).max, np.uint64)
    pairs[PART: reach + n] = mix(words.hash[:-1] * np.uint64(3) + words.hash[1:])
    parts = np.flatnonzero(sliding_least(pairs, 2 * reach + 1) == pairs[reach: reach + n])
    row = np.searchsorted(first, parts, "right") - 1
    inner = (parts >= first[row] + PART) & (parts + PART <= first[np.minimum(row + 1, len(block))])
    parts = np.union1d(first[:-1], parts[inner])
    both = np.concatenate([np.column_stack([b, np.append(b[1:], n)]) for b in (lines[lines < n], parts[parts < n])])
    both = np.unique(both[both[:, 1] - both[:, 0] >= LENGTH], axis=0)
    return both[:, 0], both[:, 1]


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = words_of(block)
        if len(words.hash):
            yield pa.RecordBatch.from_arrays([pa.array(_windows(words)[2].view(np.int64))], ["content"])


def _places(bands: int, rows: int, repeated: np.ndarray):
    """Byte range and content hash of the windows in a bit set and of every paragraph; paragraphs have band keys."""
    salts = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def rows_of(block: TextBlock, words: Words, begin: np.ndarray, end: np.ndarray, content: np.ndarray, keys: pa.Array):
        row = np.searchsorted(words.first, begin, "right") - 1
        offset = block.offsets[row]
        return pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id").take(pa.array(row)), pa.array(words.start[begin] - offset),
             pa.array(words.end[end - 1] - offset), pa.array(content.view(np.int64)), keys],
            ["doc_id", "start", "end", "content", "bands"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = words_of(block)
            found = words.hash
            if not len(found):
                continue
            begin, end, content = _windows(words)
            again = held(repeated, content)
            begin, end, content = begin[again], end[again], content[again]
            yield rows_of(block, words, begin, end, content, pa.nulls(len(begin), pa.list_(pa.int64())))

            begin, end = _paragraphs(block, words)
            if not len(begin):
                continue
            runs = shingles(found, SHINGLE)
            # Every second range of reduceat lies between two paragraphs.
            edges = np.column_stack([begin, end - SHINGLE + 1]).ravel()
            runs = np.append(runs, np.uint64(0))
            least = [np.minimum.reduceat(mix(runs ^ salt), edges)[::2] for salt in salts]
            keys = [mix(sum(least[b * rows: (b + 1) * rows], np.full(len(begin), b, np.uint64))) for b in range(bands)]
            keys = pa.FixedSizeListArray.from_arrays(pa.array(np.column_stack(keys).ravel().view(np.int64)), bands)
            yield rows_of(block, words, begin, end, mix(~_word_ranges(found, begin, end)), keys.cast(pa.list_(pa.int64())))

    return places


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before and after listed windows, nearest first, and where the window would begin or end with them."""
    near = np.arange(LENGTH)
    for block in text_blocks(batches):
        words = words_of(block)
        code = (words.hash >> np.uint64(32)).astype(np.uint32)
        listed = block.rows.column("listed")
        row = np.repeat(np.arange(len(block)), listed.value_lengths().to_numpy())
        content, start = (listed.flatten().field(k) for k in range(2))
        for low in range(0, len(row), 20_000):
            part = slice(low, low + 20_000)
            of, offset = row[part, None], block.offsets[row[part], None]
            begin = np.searchsorted(words.start, offset[:, 0] + start.to_numpy()[part])[:, None]
            first, last = words.first[of], words.first[of + 1]
            left, right = begin - near, np.minimum(begin + LENGTH, last) - 1 + near
            starts = words.start[np.maximum(left, first)] - offset
            ends = words.end[np.minimum(right, last - 1)] - offset
            before = np.where(left >= first, code[np.maximum(left, 0)], 0)[:, 1:]
            after = np.where(right < last, code[np.minimum(right, len(code) - 1)], 0)[:, 1:]
            around = np.hstack([before, after, starts, ends]).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [content.slice(low, 20_000), block.rows.column("doc_id").take(pa.array(row[part])),
                 start.slice(low, 20_000), pa.array([r.tobytes() for r in around], pa.binary())],
                ["content", "doc_id", "start", "around"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of the whole run that a window shares with the first one like it, in both texts."""
    side = LENGTH - 1
    for batch in batches:
        if not batch.num_rows:
            continue
        here, there = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
                       for c in ("around", "first_around"))
        same = here[:, : 2 * side] == there[:, : 2 * side]
        each = np.arange(batch.num_rows)
        left, right = (np.logical_and.accumulate(x, axis=1).sum(axis=1) for x in (same[:, :side], same[:, side:]))
        ranges = [pa.array(x[each, at].astype(np.int64)) for x in (here, there)
                  for at in (2 * side + left, 2 * side + LENGTH + right)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("content", "copies", "doc_id", "first_id")), *ranges],
            ["content", "copies", "doc_id", "first_id", "start", "end", "first_start", "first_end"])


def _shared_runs(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows that occur at least twice, each run of them extended as far as it agrees with the first place like it.

    Where the next window touches this one and both have their first places side by
    side, the run goes on in both texts; only the others are compared word by word.
    """
    repeated = (windows.groupBy("content").agg(F.count(F.lit(1)).alias("copies"),
                                               F.min(F.struct("doc_id", "start", "end")).alias("first"))
                .where("copies > 1"))
    beside = Window.partitionBy("doc_id").orderBy("start")
    place = F.struct("start", "end", "first")
    touches = lambda a, b: ((b["start"] <= a["end"] + 1) & (a["first"]["doc_id"] == b["first"]["doc_id"])
                            & (b["first"]["start"] - a["first"]["start"] == b["start"] - a["start"]))
    others = (windows.join(repeated, "content").withColumn("here", place)
              .withColumn("before", F.lag("here").over(beside)).withColumn("after", F.lead("here").over(beside))
              .where("doc_id <> first.doc_id or start <> first.start")
              .select("content", "copies", "doc_id", "start", "end", F.col("first.doc_id").alias("first_id"),
                      F.col("first.start").alias("first_start"), F.col("first.end").alias("first_end"),
                      F.coalesce(touches(F.col("before"), F.col("here")) & touches(F.col("here"), F.col("after")),
                                 F.lit(False)).alias("inner")))
    others = kept(others, "repeated_windows")
    ends = others.where("not inner")
    firsts = ends.select("content", "copies", "first_id", F.col("first_start").alias("first_at")).distinct()
    listed = (ends.select("content", "doc_id", "start")
              .unionByName(firsts.select("content", F.col("first_id").alias("doc_id"), F.col("first_at").alias("start")))
              .groupBy("doc_id").agg(F.collect_list(F.struct("content", "start")).alias("listed")))
    around = kept(texts.join(listed, "doc_id").select("doc_id", "text", "listed")
                  .mapInArrow(_surroundings, "content long, doc_id long, start long, around binary"), "window_surroundings")
    firsts = firsts.join(around.select("content", F.col("doc_id").alias("first_id"), F.col("start").alias("first_at"),
                                       F.col("around").alias("first_around")), ["content", "first_id", "first_at"])
    extended = (around.join(firsts, "content").where("doc_id <> first_id or start <> first_at")
                .select("content", "copies", "doc_id", "first_id", "around", "first_around")
                .mapInArrow(_extended, "content long, copies long, doc_id long, first_id long, start long, end long, "
                                       "first_start long, first_end long"))
    runs = kept(extended.unionByName(others.where("inner").drop("inner")), "shared_runs")
    discard(others, around)
    first = (runs.groupBy("content", "copies", "first_id")
             .agg(F.min("first_start").alias("start"), F.max("first_end").alias("end")))
    columns = ["start", "end", F.col("content").alias("cluster_id"), "copies"]
    return (runs.select("doc_id", *columns, F.lit(True).alias("removed"))
            .unionByName(first.select(F.col("first_id").alias("doc_id"), *columns, F.lit(False).alias("removed"))))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of listed byte ranges."""
    for block in text_blocks(batches):
        words = words_of(block)
        runs = shingles(words.hash, SHINGLE)
        rows = []
        for offset, listed in zip(block.offsets, block.rows.column("listed").to_pylist()):
            for one in listed:
                begin, end = np.searchsorted(words.start, [offset + one["start"], offset + one["end"]])
                tokens = np.unique(runs[begin: end - SHINGLE + 1]).tobytes()
                rows.append({"doc_id": one["content"], "tile": one["tile"], "tokens": tokens})
                if len(rows) == 5_000:
                    yield pa.RecordBatch.from_pylist(rows, _SETS)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SETS)


def _near_links(texts: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all contents with a common band key whose shingles are similar enough.

    All contents of a key are compared with each other. A key with many is dealt
    into parts, and each two parts meet in a tile of their own.
    """
    keys = contents.select("content", (F.col("ref.end") - F.col("ref.start")).alias("bytes"),
                           F.explode("bands").alias("key"))
    # Near copies share several keys; keys with the same contents are compared once.
    groups = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.sum("bytes").alias("bytes"),
                                      F.bit_xor(F.xxhash64("content")).alias("which"))
              .where("members > 1").groupBy("members", "bytes", "which").agg(F.min("key").alias("key")))
    parts = F.ceil(F.greatest(F.col("members") / LIST_MEMBERS, F.col("bytes") / TILE_BYTES))
    own = F.pmod(F.xxhash64("content"), F.col("parts"))
    tiles = F.when(F.col("parts") == 1, F.array("key")).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("own")),
        lambda x: F.xxhash64("key", F.least(x, F.col("own")), F.greatest(x, F.col("own")))))
    chosen = (keys.select("content", "key").join(groups.select("key", parts.alias("parts")), "key")
              .withColumn("own", own).select("content", F.explode(tiles).alias("tile")))
    listed = kept(contents.select("content", "ref").join(chosen, "content").groupBy("ref.doc_id")
                  .agg(F.collect_list(F.struct("ref.start", "ref.end", "content", "tile")).alias("listed")),
                  "paragraph_places")
    return (texts.join(listed, "doc_id").select("text", "listed")
            .mapInArrow(_shingle_sets, "doc_id long, tile long, tokens binary")
            .repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_verify(100 * similarity), "a long, b long"))


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Passages and paragraphs that occur at least twice in a corpus, exactly or nearly.

    ``docs`` has doc_id (unique) and text; texts without words have none. Each
    shared run of 31 words and more is covered as a whole, shorter ones of at least
    16 words mostly, and texts of fewer words when another text equals them. All paragraphs that share a band key are compared by the exact
    Jaccard similarity of their 5-word shingles, and links are followed to whole
    clusters. ``recall`` is the chance that a pair just similar enough shares a key.

    Returns doc_id, start and end (bytes of the text), cluster_id, copies (the
    cluster's size) and removed, true for all but the first place of a cluster.
    Rows of one text may overlap. A repeated passage reaches as far as it agrees
    with the first place of its cluster. An empty table gives no rows.
    """
    bands, rows = tune_bands(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Most windows occur once; counting bare hashes first leaves their places unwritten.
    twice = texts.select("text").mapInArrow(_window_hashes, "content long").groupBy("content").count().where("count > 1")
    found = kept(texts.mapInArrow(_places(bands, rows, bit_set(twice, "content")),
                                  "doc_id long, start long, end long, content long, bands array<long>"), "paragraphs")
    runs = _shared_runs(texts, found.where("bands is null").drop("bands"))
    found = found.where("bands is not null")
    # One row for each content from here on; copies are only counted.
    contents = kept(found.groupBy("content").agg(F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands"),
                                                 F.min(F.struct("doc_id", "start", "end")).alias("ref")), "contents")
    free_shuffles(docs.sparkSession)
    near = _near_links(texts, contents, similarity)
    joined = connected_components(near, "a", "b")

    clusters = (contents.join(joined, F.col("content") == F.col("node"), "left")
                .where("n > 1 or component is not null")
                .select("content", "n", "ref", F.coalesce("component", "content").alias("cluster_id")))
    clusters = kept(clusters, "paragraph_clusters")
    sizes = clusters.groupBy("cluster_id").agg(F.sum("n").alias("copies"), F.min("ref").alias("first"))
    members = clusters.select("content", "cluster_id").join(sizes, "cluster_id")
    return (found.select("doc_id", "start", "end", "content").join(members, "content")
            .select("doc_id", "start", "end", "cluster_id", "copies",
                    ((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))).alias("removed"))
            .unionByName(runs))


def document_repeated_paragraphs(spark, base_dir: str) -> DataFrame:
    """All paragraphs of the documents that recur at 80 % similarity."""
    return repeated_paragraphs(documents(spark, base_dir))
