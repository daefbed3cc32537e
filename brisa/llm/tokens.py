"""Token ids of whole texts, encoding every distinct word of a block once.

A byte-level tokenizer never lets a token reach from a visible character into
the blanks behind it, nor from a letter into a mark such as a full stop. Texts
are cut there, equal pieces of a block are encoded once, and a worker remembers
pieces for the next blocks.
"""

from __future__ import annotations

import os
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from brisa.llm.blocks import RangeHash, TextBlock, ranges, remembered

REMEMBERED = 500_000         # pieces that a worker remembers at most, about 40 bytes each
NEWEST = 1 << 16           # remembered pieces that are not sorted yet
LONG = 64                  # longer pieces are encoded anew each time

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
# Bytes behind which a blank always begins a new piece; other control characters may count as blanks.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
VISIBLE[0x80:] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# Marks that never join the letters before them; an apostrophe may.
MARK = VISIBLE & ~LETTER
MARK[[0x27, *range(0x30, 0x3A), *range(0x80, 0x100)]] = False
ASCII = np.arange(256) < 0x80
# A cut needs the same bit of what begins behind it and of what stands before it: 1 for blanks, 2 for marks.
BEFORE = (VISIBLE + 2 * LETTER).astype(np.uint8)
# UTF-8 of the blanks beyond ASCII, as numbers.
WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                                                  0x202F, 0x205F, 0x3000)])


def _piece_starts(block: TextBlock, begins: np.ndarray) -> np.ndarray:
    """Places where texts begin, where a blank follows a visible character, and where a mark follows a letter."""
    data = block.data
    cut = np.zeros(len(data), bool)
    cut[1:] = begins[data[1:]] & BEFORE[data[:-1]]
    wide = np.flatnonzero(cut)
    wide = wide[data[wide - 1] >= 0x80]
    two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    three = data[wide - 3].astype(np.int64) << 16 | two
    cut[wide[np.isin(two, WIDE_BLANKS) | np.isin(three, WIDE_BLANKS)]] = False
    first = block.offsets[:-1]
    cut[first[first < block.offsets[1:]]] = True
    return np.flatnonzero(cut)


def _lists(counts: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.uint32()))


class Encoder:
    """Encode the texts of a block to unsigned 32-bit ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # Bytes that each id stands for: one for each letter of its written form, except for special tokens.
        special = self._tokenizer.get_added_tokens_decoder()
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for written, token in vocabulary.items():
            self._bytes[token] = len(written.encode()) if token in special else len(written)
        marks = MARK.copy()                  # a cut must not fall inside a special token
        for token in special.values():
            marks[list(token.content.encode()[1:])] = False
        self._begins = (BLANK + 2 * marks).astype(np.uint8)
        self._keys, self._ids = np.zeros(0, np.uint64), _lists(np.zeros(0, np.int64), np.zeros(0, np.uint32))
        self._again = np.zeros(0, bool)
        self._sorted, self._order = self._keys, np.zeros(0, np.int64)     # of the pieces remembered first

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [one.ids for one in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(map(len, found), np.int64, len(found)),
                np.fromiter(chain.from_iterable(found), np.uint32))

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, joined: np.ndarray) -> pa.ListArray:
        """Ids of pieces; those marked ``joined`` keep their ids when written one after the other."""
        together, apart = np.flatnonzero(joined), np.flatnonzero(~joined)
        lists = []
        if len(together):
            sizes = (end - start)[together]
            text = data[ranges(start[together], sizes)[1]].tobytes().decode("utf-8", "replace")
            ids = self._each([text])[1]
            upto = np.cumsum(self._bytes[ids])
            if upto[-1] != sizes.sum():           # bytes that are no UTF-8
                return self._encode(data, start, end, np.zeros(len(start), bool))
            lists.append(_lists(np.diff(np.searchsorted(upto, np.cumsum(sizes), "right"), prepend=0), ids))
        lists.append(_lists(*self._each([data[a:b].tobytes().decode("utf-8", "replace")
                                         for a, b in zip(start[apart].tolist(), end[apart].tolist())])))
        return pa.concat_arrays(lists).take(pa.array(np.argsort(np.concatenate([together, apart]))))

    def __call__(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids of each text)."""
        start = _piece_starts(block, self._begins)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(block), np.int64)
        end = np.append(start[1:], len(block.data))
        distinct = pa.array(RangeHash(block.data)(start, end)).dictionary_encode()
        keys, same = distinct.dictionary, distinct.indices.to_numpy()
        first = np.zeros(len(keys), np.int64)
        first[same[::-1]] = np.arange(len(same))[::-1]

        places = self._find(keys)
        self._again[places[places >= 0]] = True
        missing = np.flatnonzero(places < 0)
        a, b = start[first[missing]], end[first[missing]]
        # A piece that begins with a blank and ends visibly reads the same between others.
        joined = BLANK[block.data[a]] & (~np.isin(b, block.offsets[1:]) | (VISIBLE & ASCII)[block.data[b - 1]])
        made = self._encode(block.data, a, b, joined)
        places[missing] = len(self._keys) + np.arange(len(missing))
        lists = pa.concat_arrays([self._ids, made])
        found = lists.take(pa.array(places)).take(pa.array(same))
        upto = found.offsets.to_numpy().astype(np.int64)
        self._remember(lists, np.concatenate([self._keys, keys.to_numpy()[missing]]), missing, b - a <= LONG)
        return found.flatten().to_numpy(), np.diff(upto[np.searchsorted(start, block.offsets)] - upto[0])

    def _find(self, keys: pa.Array) -> np.ndarray:
        """Place of each key among the remembered pieces, -1 if it is new."""
        if len(self._keys) - len(self._sorted) > NEWEST:
            self._order = np.argsort(self._keys)
            self._sorted = self._keys[self._order]
        recent = pc.index_in(keys, value_set=pa.array(self._keys[len(self._sorted):])).fill_null(-1).to_numpy().astype(np.int64)
        places = np.where(recent >= 0, recent + len(self._sorted), -1)
        if len(self._sorted):
            keys = keys.to_numpy()
            at = np.minimum(np.searchsorted(self._sorted, keys), len(self._sorted) - 1)
            places = np.where(self._sorted[at] == keys, self._order[at], places)
        return places

    def _remember(self, lists: pa.ListArray, keys: np.ndarray, missing: np.ndarray, short: np.ndarray) -> None:
        again = np.concatenate([self._again, np.zeros(len(missing), bool)])
        kept = np.ones(len(keys), bool)
        kept[len(self._keys):] = short
        if len(keys) > REMEMBERED:               # go on with what came up again
            kept &= again
            again[:] = False
            self._sorted = self._keys[:0]
        if not kept.all():
            keys, again, lists = keys[kept], again[kept], lists.take(pa.array(np.flatnonzero(kept)))
        self._keys, self._again, self._ids = keys, again, lists


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids with ``end_id`` behind each text, first place of each text and the end)."""
    return np.insert(ids, np.cumsum(counts), end_id), np.concatenate([[0], np.cumsum(counts + 1)])


def tokenizer_file(path: str | None = None) -> str:
    """The given tokenizer file, or byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_encoder(spark: SparkSession, path: str | None = None):
    """A function for tasks that returns the worker's encoder for a tokenizer file read here."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        definition = file.read()
    sent = spark.sparkContext.broadcast(definition)
    key = blake2b(definition.encode()).digest()

    def encoder() -> Encoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        kept = remembered()
        if key not in kept:
            kept[key] = Encoder(sent.value)
        return kept[key]

    return encoder
