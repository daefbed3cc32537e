"""Packing of tokenised documents into as few training sequences as best-fit decreasing finds.

Best fit looks at nothing but lengths, and there are no more lengths than a
sequence has tokens. So the packing is planned from the number of pieces of each
length, whatever the size of the corpus: pieces of one length fill sequences with
the same room all at once. The plan is a short table; each piece finds its place
there by its number in the order of falling lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.blocks import text_blocks
from brisa.llm.tables import documents, kept
from brisa.llm.tokens import shared_encoder, with_end
from brisa.operators.relational import global_rank

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary())])


class OpenSequences:
    """Open sequences by the room they have left, in runs of consecutive numbers.

    A segment tree over the rooms tells which of them occur, so the tightest one
    that is large enough is found in as many steps as the tree is deep.
    """

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._any = np.zeros(2 * self._leaves, bool)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self._runs.setdefault(room, []).append((first, count))
            node = room + self._leaves
            while node and not self._any[node]:
                self._any[node] = True
                node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that some sequence has."""
        node = length + self._leaves
        while not self._any[node]:
            while node & 1:            # a right child: go on behind the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        return node - self._leaves

    def take(self, room: int) -> tuple[int, int]:
        """Remove a run of sequences with this room: (first number, count)."""
        runs = self._runs[room]
        run = runs.pop()
        node = room + self._leaves
        if not runs:
            self._any[node] = False
            while node > 1 and not (self._any[node] or self._any[node ^ 1]):
                node >>= 1
                self._any[node] = False
        return run


def best_fit_plan(lengths: Iterable[tuple[int, int]], size: int) -> np.ndarray:
    """Where best-fit decreasing puts pieces, given (length, number of pieces) of each length up to ``size``.

    Returns rows (first piece, pieces in each sequence, first sequence, offset,
    length): from its first piece on, in the order of falling lengths, a row lays
    so many pieces side by side into each of consecutive sequences.
    """
    plan, open_, piece, sequences = [], OpenSequences(size), 0, 0
    for length, left in sorted(lengths, reverse=True):
        while left:
            room = open_.tightest(length)
            if room is None:
                room = size
                first, count = sequences, -(-left // (size // length))
                sequences += count
            else:
                first, count = open_.take(room)
            # The sequence that got a piece stays the tightest one until no further piece fits.
            each = min(room // length, left)
            filled = min(left // each, count)
            plan.append((piece, each, first, size - room, length))
            open_.add(room - each * length, first, filled)
            open_.add(room, first + filled, count - filled)
            piece += each * filled
            left -= each * filled
    return np.array(plan, np.int64).reshape(-1, 5)


def best_fit(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is from 1 to ``size``.

    ``pieces`` also has doc_id and piece, which order pieces of one length; any other
    columns come along. Sequences hold ``size`` at most and have no gaps.
    """
    spark = pieces.sparkSession
    lengths = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()       # at most ``size`` rows
    plan = spark.sparkContext.broadcast(best_fit_plan([(r.length, r.n) for r in lengths], size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, each, sequence, offset, length = plan.value.T
        for batch in batches:
            number = batch.column("_number").to_numpy() - 1
            row = np.searchsorted(first, number, "right") - 1
            ahead = number - first[row]
            found = (sequence[row] + ahead // each[row], offset[row] + ahead % each[row] * length[row])
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "_number"]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found)], names)

    numbered = global_rank(pieces, [F.desc("length"), "doc_id", "piece"], "_number")
    names = [*pieces.columns, "sequence_id", "offset"]
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Token ids of all documents, each followed by ``end_id``, in pieces of at most ``size`` ids.

    ``docs`` has doc_id and text (null: empty); other columns are ignored, doc_id may
    repeat or be null. Only longer documents are cut, into pieces of ``size`` ids
    behind a first one that may be shorter. Returns doc_id, piece (from 0), start,
    length and ids (little-endian unsigned 32-bit); no rows for an empty table.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder()
        for block in text_blocks(batches):
            ids, upto = with_end(*encoded(block), end_id)
            tokens = np.diff(upto)
            pieces = -(-tokens // size)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = tokens[doc] - (pieces[doc] - 1 - piece) * size
            start = np.maximum(end - size, 0)
            # Pieces follow each other in the ids without gaps.
            offsets = np.concatenate([[0], 4 * np.cumsum(end - start)]).astype(np.int32)
            binary = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(end - start), binary], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_tightly(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """The pieces of :func:`token_pieces` with their sequence_id and offset by best-fit decreasing."""
    return best_fit(kept(token_pieces(docs, size, end_id, tokenizer), "token_pieces"), size)


def tightly_packed_documents(spark, base_dir: str) -> DataFrame:
    """All documents in as few sequences of 2,048 tokens as best fit finds, with a checksum of each piece's ids."""
    pieces = token_pieces(documents(spark, base_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return best_fit(kept(pieces, "token_pieces"), 2048)
