"""Packing of tokenised documents into training sequences, in one pass and bounded space.

Each task keeps a fixed number of open sequences. A piece goes where it leaves
the least room; when it fits nowhere, the fullest sequence is closed and a new
one opened; if it would leave much room, the beginning of the piece fills it
first. Sequences that are still open when their partition ends are taken
apart and packed again, many partitions at a time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.blocks import text_blocks
from brisa.llm.tables import documents, kept
from brisa.llm.tokens import shared_encoder, with_end

OPEN_SEQUENCES = 256
MOST_PADDING = 64          # a sequence closes with at most 1 part in so many left empty
MERGED_PARTITIONS = 64     # partitions whose open sequences one task packs again
OPEN_IN_ORDER = 16         # most open sequences when documents have an order; fewer keep pieces closer to their place
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, "
          "open boolean")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])


class Packer:
    """Best fit into a bounded number of open sequences; closed ones are returned as they close."""

    def __init__(self, size: int, base: int, open_sequences: int = OPEN_SEQUENCES):
        self._size, self._next, self._limit = size, base, open_sequences
        self._room: list[tuple[int, int]] = []          # (room left, sequence), least room first
        self._held: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> list[tuple]:
        """Place (doc_id, start, length, doc_tokens, ids); returns the pieces of a sequence that this closes."""
        length, closed = piece[2], []
        at = bisect_left(self._room, (length, -1))
        if at < len(self._room):
            room, sequence = self._room.pop(at)
        else:
            if len(self._room) >= self._limit:
                room, sequence = self._room.pop(0)
                closed = self._held.pop(sequence)
                if room > self._size // MOST_PADDING:
                    doc_id, start, _, tokens, ids = piece
                    closed.append((doc_id, start, room, tokens, ids[:4 * room], sequence, self._size - room, False))
                    return closed + self.add((doc_id, start + room, length - room, tokens, ids[4 * room:]))
            room, sequence, self._next = self._size, self._next, self._next + 1
            self._held[sequence] = []
        self._held[sequence].append((*piece, sequence, self._size - room, False))
        if room > length:
            insort(self._room, (room - length, sequence))
            return closed
        return closed + self._held.pop(sequence)

    def skip_to(self, sequence: int) -> None:
        """Number the sequences opened from now on from ``sequence``, or on from the last one if that is higher."""
        self._next = max(self._next, sequence)

    def rest(self) -> list[tuple]:
        """Pieces of the sequences that are still open."""
        return [piece for pieces in self._held.values() for piece in pieces]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _packed(pieces: Iterator[tuple], size: int, base: int, last: bool, open_sequences: int) -> Iterator[pa.RecordBatch]:
    packer, done, held = Packer(size, base, open_sequences), [], 0
    for piece in pieces:
        for row in packer.add(piece):
            done.append(row)
            held += row[2]
        if held > 1_000_000:
            yield _batch(done)
            done, held = [], 0
    done += [(*row[:-1], not last) for row in packer.rest()]
    for low in range(0, len(done), 2_000):
        yield _batch(done[low: low + 2_000])


def _pieces(encoder, size: int, end_id: int):
    def pieces(batches):
        for block in text_blocks(batches):
            ids, upto = with_end(*encoder(block), end_id)
            ids, upto = ids.tobytes(), upto.tolist()
            for doc_id, first, after in zip(block.rows.column("doc_id").to_pylist(), upto, upto[1:]):
                tokens = after - first
                for start in range(0, tokens, size):
                    part = ids[4 * (first + start): 4 * min(first + start + size, after)]
                    yield doc_id, start, len(part) // 4, tokens, part

    return pieces


def pack(docs: DataFrame, size: int = 2048, end_id: int = 1, tokenizer: str | None = None,
         open_sequences: int = OPEN_SEQUENCES, order: Sequence[Column | str] = ()) -> DataFrame:
    """Token ids of all documents laid into sequences of at most ``size`` tokens.

    ``docs`` has doc_id and text (null: empty); other columns are ignored and
    doc_id may repeat or be null. Each document's ids are followed by ``end_id``
    and cut where they exceed a sequence or fill one that would close with much
    room. ``tokenizer`` is a byte-level
    tokenizer file, by default the one found through TOKENIZER_DIR. With ``order``,
    documents are sorted by it first and sequence_id ascends with it, but for the
    documents that wait in open sequences of the same partition.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and
    offset, its place there without gaps. An empty table gives no rows.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    if order:
        open_sequences = min(open_sequences, OPEN_IN_ORDER)

    def first(batches):
        part = TaskContext.get().partitionId()
        yield from _packed(_pieces(encoder(), size, end_id)(batches), size, part << 36, False, open_sequences)

    def second(batches):
        part = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _packed(rows, size, (1 << 62) + (part << 36), True, open_sequences)

    def second_in_order(batches):
        packer = Packer(size, 0, open_sequences)
        for batch in batches:
            done = []
            for *piece, sequence in zip(*(c.to_pylist() for c in batch.columns)):
                # Behind the closed sequences of the partition that the piece comes from.
                packer.skip_to((sequence >> 36 << 36) + (1 << 35))
                done += packer.add(tuple(piece))
            if done:
                yield _batch(done)
        if done := packer.rest():
            yield _batch(done)

    texts = (docs.orderBy(*order) if order else docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    done = kept(texts.mapInArrow(first, SCHEMA), "packed")
    rest = done.where("open")
    parts = rest.agg(F.count_distinct(F.shiftright("sequence_id", 36))).first()[0]
    tasks = max(1, -(-parts // MERGED_PARTITIONS))
    if order:
        again = (rest.select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset")
                 .repartitionByRange(tasks, F.shiftright("sequence_id", 36)).sortWithinPartitions("sequence_id", "offset")
                 .drop("offset").mapInArrow(second_in_order, SCHEMA))
    else:
        again = (rest.select("doc_id", "start", "length", "doc_tokens", "ids")
                 .repartition(tasks, "doc_id", "start")
                 .sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids")
                 .mapInArrow(second, SCHEMA))
    return done.where("not open").unionByName(kept(again, "packed")).drop("open")


def packed_documents(spark, base_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return pack(documents(spark, base_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
