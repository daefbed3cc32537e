"""Removal of long repeated byte strings with a growing family of suffix indexes.

A full suffix array of a corpus is several times its size, so suffixes are
sampled: in every stretch of ``length`` bytes the short string with the least
hash marks one suffix. Equal stretches mark it at the same place, so two equal
stretches always meet at the suffixes that begin with that string. A batch of
documents becomes one sorted level of the index; it is scanned against the
levels before it, and levels of equal size merge, so that n batches leave about
log2(n) levels and each suffix is rewritten about log2(n) times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.blocks import RangeHash, complete_runs, mix, ranges, run_starts, sliding_least, text_blocks
from brisa.llm.tables import bounded, documents, fold, free_name, kept

HEAD_PART = 8             # suffixes are ordered by the hash of their first length / 8 bytes
PLACE_BITS = 24           # a text is sampled in pieces of at most 2^24 bytes
TASK_STRETCHES = 50_000   # suffixes with one head that a task compares at once


def _sampled(data: np.ndarray, offsets: np.ndarray, length: int):
    """Sampled suffixes of a block: row, place, first and last start of the stretches that chose it, two hashes."""
    if len(data) < length:
        return None
    hashes, opening = RangeHash(data), max(length // HEAD_PART, 1)
    at = np.arange(len(data) - opening + 1)
    head = hashes(at, at + opening)
    key = head & np.uint64(~((1 << PLACE_BITS) - 1) & (2**64 - 1)) | at.astype(np.uint64)
    chosen = (sliding_least(key, length - opening + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    row, start = ranges(offsets[:-1], count)
    if not len(row):
        return None
    chosen = chosen[start]
    first = run_starts(row, chosen)
    row, low, place = row[first], start[first], chosen[first]
    high = start[np.append(first[1:], len(start)) - 1]
    tail = mix(hashes(low, high + length) ^ mix((place - low).astype(np.uint64)))
    return row, place - offsets[row], low - offsets[row], high - offsets[row], head[place], tail


def _suffixes(length: int):
    names = ["doc_id", "place", "low", "high", "head", "tail"]
    fields = "doc_id long, place long, low long, high long, head long, tail long"
    piece = (1 << PLACE_BITS) - 1

    def suffixes(batches):
        for block in text_blocks(batches):
            # Pieces of a very long text overlap, so every stretch lies in one of them.
            for base in range(0, max(len(block.data) - length + 1, 1), piece - length + 1):
                data = block.data[base: base + piece]
                offsets = np.clip(block.offsets - base, 0, len(data)) if len(block) > 1 else np.array([0, len(data)])
                found = _sampled(data, offsets, length)
                if found:
                    row, place, low, high, head, tail = found
                    yield pa.RecordBatch.from_arrays(
                        [block.rows.column("doc_id").take(pa.array(row)), *(pa.array(x + base) for x in (place, low, high)),
                         pa.array(head.view(np.int64)), pa.array(tail.view(np.int64))], names)

    return suffixes, fields


class SuffixIndex:
    """Levels of sampled suffixes: one row for each head and surrounding stretch, with its number and first place."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []
        self._shared: list[DataFrame] = []

    @staticmethod
    def _level(rows: DataFrame) -> DataFrame:
        level = rows.groupBy("head", "tail").agg(F.sum("n").alias("n"), F.min("ref").alias("ref"))
        return kept(level.sortWithinPartitions("head", "tail"), "suffix_level")

    def add(self, suffixes: DataFrame) -> None:
        """Index one batch: scan it against every level, then merge levels of equal size."""
        new = self._level(suffixes.select("head", "tail", F.lit(1).cast("long").alias("n"),
                                          F.struct("doc_id", "place", "low", "high").alias("ref")))
        self._shared.append(new.groupBy("head").agg(F.sum("n").alias("n")).where("n > 1").select("head"))
        for _, level in self.levels:
            self._shared.append(new.select("head").join(level.select("head"), "head", "left_semi"))
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            new = self._level(new.unionByName(self.levels.pop()[1]))
            rank += 1
        self.levels.append((rank, new))

    def repeated(self) -> DataFrame:
        """Rows (head, tail, n, ref) of all levels whose head occurs at least twice."""
        heads, rows = self._shared[0], self.levels[0][1]
        for more in self._shared[1:]:
            heads = heads.unionByName(more)
        for _, more in self.levels[1:]:
            rows = rows.unionByName(more)
        rows = rows.join(heads.distinct(), "head", "left_semi")
        if len(self.levels) > 1:
            rows = rows.groupBy("head", "tail").agg(F.sum("n").alias("n"), F.min("ref").alias("ref"))
        return rows


def _cut_out(length: int):
    """The bytes around each listed suffix of a document."""
    schema = pa.schema([("head", pa.int64()), ("doc_id", pa.int64()), ("low", pa.int64()), ("crowd", pa.int64()),
                        ("data", pa.binary())])

    def cut_out(batches):
        for block in text_blocks(batches):
            columns: list[list] = [[] for _ in schema]
            held = 0
            for row, listed in enumerate(block.rows.column("listed").to_pylist()):
                base, doc_id = block.offsets[row], block.rows.column("doc_id")[row].as_py()
                for one in listed:
                    data = block.data[base + one["low"]: base + one["high"] + length].tobytes()
                    for column, value in zip(columns, (one["head"], doc_id, one["low"], one["crowd"], data)):
                        column.append(value)
                    held += len(data)
                if held > 4_000_000 or row == len(block) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                                     schema=schema)
                    columns, held = [[] for _ in schema], 0

    return cut_out, "head long, doc_id long, low long, crowd long, data binary"


def _stretches(rows: pa.Table, length: int):
    """(row, start within the row, hash) of every stretch of ``length`` bytes in the rows' data."""
    data = rows["data"].combine_chunks()
    data = data.chunk(0) if isinstance(data, pa.ChunkedArray) else data
    offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset: data.offset + len(data) + 1].astype(np.int64)
    text = np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    offsets -= offsets[0]
    row, start = ranges(offsets[:-1], np.diff(offsets) - length + 1)
    return row, start - offsets[row], RangeHash(text)(start, start + length)


def _compare(length: int):
    """Spans of the stretches that occur in two rows of one head."""

    def compare(batches: Iterator[pa.RecordBatch]):
        for table in complete_runs(batches, "head"):
            # Equal stretches have equal heads, so complete runs can be compared side by side.
            heads = run_starts(table["head"].to_numpy())
            cuts = [0]
            for end in [*heads[1:], table.num_rows]:
                if end - cuts[-1] >= 4_000 or end == table.num_rows:
                    cuts.append(int(end))
            for low, high in zip(cuts[:-1], cuts[1:]):
                rows = table.slice(low, high - low)
                row, start, found = _stretches(rows, length)
                order = np.argsort(found)
                equal = found[order][1:] == found[order][:-1]
                again = np.zeros(len(found), bool)
                again[order[1:][equal]] = True
                again[order[:-1][equal]] = True
                row, start = row[again], start[again]
                if not len(row):
                    continue
                first = run_starts(row, start - np.arange(len(start)))
                last = np.append(first[1:], len(start)) - 1
                base = rows["low"].to_numpy()[row[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["doc_id"].to_numpy()[row[first]]), pa.array(base + start[first]),
                     pa.array(base + start[last] + length)], ["doc_id", "start", "end"])

    return compare


def _spread_out(length: int):
    def spread_out(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 1_000):
                rows = pa.Table.from_batches([batch.slice(low, 1_000)])
                row, start, found = _stretches(rows, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(rows["doc_id"].to_numpy()[row]),
                     pa.array(rows["low"].to_numpy()[row] + start)], ["stretch", "doc_id", "start"])

    return spread_out


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its maximal removed runs; rows are sorted by document."""
    for rows in complete_runs(batches, "doc_id"):
        doc_id, start, end = (rows[c].to_numpy() for c in ("doc_id", "start", "end"))
        order = np.lexsort((start, doc_id))
        doc_id, start, end = doc_id[order], start[order], end[order]
        # Shifting each document past the one before lets one running maximum serve all of them.
        docs = run_starts(doc_id)
        longest = np.maximum.reduceat(end, docs) + 1
        shift = np.repeat(np.cumsum(longest) - longest, np.diff(np.append(docs, len(doc_id))))
        reach = np.maximum.accumulate(end + shift)
        new = np.ones(len(start), bool)
        new[1:] = (start + shift)[1:] > reach[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        doc_id, start, end = doc_id[first], start[first], (reach - shift)[last]
        docs = run_starts(doc_id)
        offsets = pa.array(np.append(docs, len(doc_id)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id[docs]), pa.ListArray.from_arrays(offsets, pa.array(start)),
             pa.ListArray.from_arrays(offsets, pa.array(end))], ["doc_id", "starts", "ends"])


def repeated_spans(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """Byte runs covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    ``docs`` has doc_id and text (null: empty), read as UTF-8. Returns doc_id,
    starts and ends (arrays of byte positions, ends exclusive) for documents with
    such runs. Strings never cross documents, may overlap themselves, and are
    judged on the input. ``batches`` is the number of parts that are indexed one
    after the other; the result doesn't depend on it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    suffixes, fields = _suffixes(length)
    sampled = kept(texts.mapInArrow(suffixes, fields), "suffixes")
    index = SuffixIndex()
    for part in range(batches):
        index.add(sampled.where(fold("doc_id", batches) == part))
    tails = kept(index.repeated(), "suffix_repeats")

    whole = (sampled.join(tails.where("n > 1").select("tail"), "tail")
             .select("doc_id", F.col("low").alias("start"), (F.col("high") + length).alias("end")))
    # Elsewhere only some of the stretches around a suffix may recur: one text of each kind is compared byte by byte.
    mixed = tails.groupBy("head").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    listed = (tails.join(mixed, "head").select("head", "ref.*", "crowd")
              .groupBy("doc_id").agg(F.collect_list(F.struct("head", "low", "high", "crowd")).alias("listed")))
    listed = kept(listed, "suffix_edges")
    size = listed.agg(F.sum(F.size("listed"))).first()[0] or 0
    cut_out, fields = _cut_out(length)
    around = texts.join(bounded(listed, size), "doc_id").mapInArrow(cut_out, fields)
    spans = "doc_id long, start long, end long"
    hot = mixed.where(F.col("crowd") > TASK_STRETCHES).limit(1).count() > 0
    if hot:
        around = kept(around, "suffix_texts")
    partly = (around.where(F.col("crowd") <= TASK_STRETCHES).repartition("head").sortWithinPartitions("head")
              .mapInArrow(_compare(length), spans))
    found = whole.unionByName(partly)
    if hot:     # too many for a task: count single stretches, which Spark sums before they are dealt out
        single = around.where(F.col("crowd") > TASK_STRETCHES).mapInArrow(
            _spread_out(length), "stretch long, doc_id long, start long")
        again = single.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("stretch")
        found = found.unionByName(single.join(again, "stretch").select(
            "doc_id", "start", (F.col("start") + length).alias("end")))
    return (found.repartition("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(_merge_spans, "doc_id long, starts array<long>, ends array<long>"))


def _rest(data: np.ndarray, starts: list[int] | None, ends: list[int] | None) -> bytes:
    if not starts:
        return data.tobytes()
    return b"".join(data[a:b].tobytes() for a, b in zip([0, *ends], [*starts, len(data)]))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        starts, ends = (block.rows.column(c).to_pylist() for c in ("starts", "ends"))
        rest = [_rest(block.data[a:b], *spans) for a, b, *spans in zip(block.offsets, block.offsets[1:], starts, ends)]
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(np.diff(block.offsets)), block.rows.column("starts"),
             block.rows.column("ends"), pa.array(rest, pa.binary())],
            ["doc_id", "n_bytes", "starts", "ends", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """Every document without its repeated strings.

    Input and rule are those of :func:`repeated_spans`. Returns doc_id, n_bytes,
    starts and ends of the removed runs (null where nothing is removed) and kept,
    the remaining bytes; a run may begin or end inside a character. An empty
    table gives no rows.
    """
    spans = kept(repeated_spans(docs, length, batches), "repeats")
    size = spans.agg(F.sum(F.size("starts"))).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (texts.join(bounded(spans, size), "doc_id", "left")
            .mapInArrow(_strip, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"))


def without_repeats(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """The rows and columns of ``docs`` with repeated strings cut from their texts.

    Characters that a cut leaves incomplete go too; null texts stay null.
    """
    found = kept(repeated_spans(docs, length, batches), "repeats")
    size = found.agg(F.sum(F.size("starts"))).first()[0] or 0
    columns, of, cuts = docs.columns, free_name(docs, "_of"), free_name(docs, "_cuts")
    spans = found.select(F.col("doc_id").alias(of), F.struct("starts", "ends").alias(cuts))

    def strip(batches):
        for block in text_blocks(batches):
            valid, spans = block.rows.column("text").is_valid().to_pylist(), block.rows.column(cuts).to_pylist()
            texts = [_rest(block.data[a:b], *(own.values() if own else (None, None))).decode(errors="ignore") if has_text else None
                     for has_text, a, b, own in zip(valid, block.offsets, block.offsets[1:], spans)]
            texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == "text" else block.rows.column(c) for c in columns], columns)

    return docs.join(bounded(spans, size), F.col("doc_id") == F.col(of), "left").mapInArrow(strip, docs.schema)


def documents_without_repeats(spark, base_dir: str) -> DataFrame:
    """All documents without byte strings of 400 or more that also occur elsewhere, as sizes and a digest."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return (remove_repeats(documents(spark, base_dir), length=400)
            .select("doc_id", "n_bytes", F.coalesce(removed, F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))
