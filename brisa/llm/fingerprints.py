"""Fingerprints of texts from closed syncmers.

A string of ANCHOR bytes is an anchor when the least hash among its inner strings
of INNER bytes lies at its first or last place. Whether a string is an anchor
depends on nothing around it, so an edit moves no anchor elsewhere. A fingerprint
keeps the anchors with the least hashes and where they lie; two fingerprints are
compared by the anchors they share at about the same distance.

Half of a short text may hold no anchor, so short texts have all their strings of a
few bytes as anchors instead. Texts of medium length have both kinds: two texts
without a common kind differ in length by more than half.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.blocks import RangeHash, run_starts, sliding_least, text_blocks
from brisa.llm.tables import documents

SHORT_TEXT = 400           # bytes from which texts have long anchors; short ones end at twice as many
KINDS = ((4, 4, 1), (40, 12, 16))     # bytes of an anchor, of its inner strings, and of the unit that places are stored in
KEPT_ANCHORS = 64
PLACE_SLACK = 64           # units by which a shared anchor may have moved against the others
_ENTRY = np.dtype([("hash", ">u4"), ("place", ">u4")])


def _anchors(data: np.ndarray, offsets: np.ndarray, size: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, hash) of all anchors of a block; a text without any is an anchor as a whole."""
    ranges = RangeHash(data)
    row = start = np.zeros(0, np.int64)
    if len(data) >= size:
        at = np.arange(len(data) - part + 1)
        inner = ranges(at, at + part)
        least = sliding_least(inner, size - part + 1)
        start = np.flatnonzero((inner[: len(least)] == least) | (inner[size - part:] == least))
        row = np.searchsorted(offsets, start, "right") - 1
        inside = start + size <= offsets[row + 1]
        row, start = row[inside], start[inside]
    end = start + size
    bare = np.setdiff1d(np.flatnonzero(np.diff(offsets) > 0), row)
    row, start, end = (np.concatenate(x) for x in ((row, bare), (start, offsets[bare]), (end, offsets[bare + 1])))
    return row, start - offsets[row], ranges(start, end)


def _kept_anchors(texts: pa.Array, size: int, part: int, unit: int) -> list[str]:
    """The anchors of one kind that each text's fingerprint keeps."""
    out = []
    for block in text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        row, place, found = _anchors(block.data, block.offsets, size, part)
        order = np.lexsort((place, found, row))
        order = order[run_starts(row[order], found[order])]
        row, place, found = row[order], place[order], found[order]
        first = np.searchsorted(row, np.arange(len(block) + 1))
        entries = np.empty(len(row), _ENTRY)
        entries["hash"], entries["place"] = found >> np.uint64(32), place // unit
        out += [b64encode(entries[a: min(b, a + KEPT_ANCHORS)].tobytes()).decode() for a, b in zip(first, first[1:])]
    return out


def fingerprints(texts: pa.Array) -> list[str]:
    """One fingerprint for each text; equal texts have equal ones and only an empty text has an empty one."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    kinds = []
    for kind, of in zip(KINDS, (size < 2 * SHORT_TEXT, size >= SHORT_TEXT)):
        found = np.full(len(texts), "", object)
        found[of] = _kept_anchors(texts.filter(pa.array(of)), *kind)
        kinds.append(found)
    return [f"{short}.{long}" if short or long else "" for short, long in zip(*kinds)]


def likeness(a: str, b: str) -> float:
    """Share of anchors (0 to 1) that two texts have in common, moved by about the same distance, judged by their fingerprints."""
    if a == b:
        return 1.0
    common = [pair for pair in zip(a.split("."), b.split(".")) if all(pair)]
    if not common:
        return 0.0
    x, y = (np.frombuffer(b64decode(one), _ENTRY) for one in common[-1])
    _, i, j = np.intersect1d(x["hash"], y["hash"], return_indices=True)
    if not len(i):
        return 0.0
    moved = x["place"][i].astype(np.int64) - y["place"][j]
    order = np.sort(moved)
    alike = np.searchsorted(order, order + PLACE_SLACK, "right") - np.searchsorted(order, order - PLACE_SLACK)
    near = np.abs(moved - order[np.argmax(alike)]) <= PLACE_SLACK
    # Only hashes below the end of a full fingerprint are known for both texts.
    ends = [one["hash"][-1] for one in (x, y) if len(one) == KEPT_ANCHORS]
    end = min(ends) if ends else np.iinfo(np.uint32).max
    shared = int((x["hash"][i][near] <= end).sum())
    total = int((x["hash"] <= end).sum() + (y["hash"] <= end).sum())
    return 2 * shared / total if total else 0.0


def with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt by doc_id ranges, sorted, each range followed by the first document after it.

    Adds ``part`` (the range) and ``after`` (true for the row that only follows).
    Behind the last range comes the first document. Only the first doc_id of each
    range is gathered in one place.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = sorted({int(b) for b in bounds})
    part = F.lit(0)
    if bounds:
        known = F.array(*(F.lit(b) for b in bounds))
        part = F.size(F.filter(known, lambda b: b <= F.col("doc_id")))
    first = {r.part: r.first for r in docs.select("doc_id", part.alias("part")).groupBy("part")
             .agg(F.min("doc_id").alias("first")).collect()}
    order = sorted(first)
    also = spark.createDataFrame([(first[p], order[i - 1]) for i, p in enumerate(order)], "first_id long, before int")
    places = F.array_compact(F.array(
        F.struct(part.alias("part"), F.lit(False).alias("after")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("after")))))
    return (docs.join(F.broadcast(also), F.col("doc_id") == F.col("first_id"), "left")
            .withColumn("to", F.explode(places)).select("doc_id", "text", "to.part", "to.after")
            .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "after", "doc_id"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its own, its edited text's and its successor's fingerprint; rows as from with_next."""
    before = None            # the last row seen: doc_id, part, text, fingerprint
    for block in text_blocks(batches):
        texts = ["" if t is None else t for t in block.rows.column("text").to_pylist()]
        prints = fingerprints(pa.array(texts, pa.string()))
        rows = list(zip(block.rows.column("doc_id").to_pylist(), block.rows.column("part").to_pylist(), texts, prints))
        rows = [before, *rows] if before else rows
        before = rows[-1]
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[1] == b[1]]
        if not pairs:
            continue
        edited = [a[2][: len(a[2]) - len(a[2]) // 2] + b[2][: len(a[2]) // 2] for a, b in pairs]
        changed = fingerprints(pa.array(edited, pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
            [a[0] for a, _ in pairs], [len(a[2]) for a, _ in pairs],
            [hashlib.sha256(t.encode()).hexdigest() for t in edited], [a[3] for a, _ in pairs], changed,
            [likeness(a[3], c) for (a, _), c in zip(pairs, changed)], [likeness(a[3], b[3]) for a, b in pairs])],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, with their likeness.

    ``docs`` has doc_id (unique, not null) and text (null: empty). The edited text
    replaces the last half of a text (rounded down) by as many characters from the
    beginning of the next document's, or all of them. The next document of the
    last one is the first. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_next(texts).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double")


def document_fingerprints(spark, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced copies."""
    return compare_edits(documents(spark, base_dir))
