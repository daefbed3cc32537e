"""Vectorised views of Arrow text columns, shared by the corpus operators.

Tasks receive Arrow batches; these helpers cut them into blocks of bounded size
and hash words or byte ranges of a whole block with a few NumPy passes, so no
Python loop runs per word or per character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

BLOCK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_remembered: dict = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (splitmix finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the rolling multiplier and of its inverse, modulo 2^64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 4096)
        both = [np.full(size, base, np.uint64) for base in (_MULTIPLIER, _INVERSE)]
        for steps in both:
            steps[0] = 1
            np.multiply.accumulate(steps, out=steps)
        if size > 4 * BLOCK_BYTES:          # for one very long text only
            return both[0], both[1]
        _powers[:] = both
    return _powers[0], _powers[1]


class RangeHash:
    """Hashes of arbitrary ranges of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


@dataclass
class TextBlock:
    """Some consecutive rows of a batch with their texts as one byte array."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def remembered() -> dict:
    """What a worker keeps from one partition of a stage to the next one; another stage starts with nothing."""
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if _remembered.setdefault("stage", stage) != stage:
        _remembered.clear()
        _remembered["stage"] = stage
    return _remembered


def give_back() -> None:
    """Return freed memory to the system; workers live on, and the next stage may need it for other things."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of at most ``limit`` bytes (a longer text forms its own block); null text is empty."""
    remembered()
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
        if not len(texts):
            continue
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
        offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield TextBlock(batch.slice(first, last - first), data[offsets[first]: offsets[last]],
                            offsets[first: last + 1] - offsets[first])
            first = last
    give_back()


# Words are runs of anything but the blank characters 0x20 and 0x09 to 0x0D.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
# The same codes for A-Z as for a-z.
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


@dataclass
class Words:
    """All words of a block: byte range, hash (ASCII case ignored) and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    ranges: RangeHash


def words_of(block: TextBlock, is_word: np.ndarray = IS_WORD) -> Words:
    inside = is_word[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(len(inside) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    # A row starts a new word and ends the one before it, even without a blank between them.
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges] |= inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    ranges = RangeHash(block.data, LOWER_CODES)
    return Words(start, end, ranges(start, end), np.searchsorted(start, block.offsets), ranges)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; all words as one when there are fewer."""
    if not len(words):
        return words
    if len(words) < size:
        places = np.arange(1, len(words) + 1, dtype=np.uint64)
        return mix(np.array([mix(words ^ mix(places)).sum() + np.uint64(len(words))], np.uint64))
    total = words[: len(words) - size + 1].copy()
    for step in range(1, size):
        total *= np.uint64(_MULTIPLIER)
        total += words[step: len(words) - size + 1 + step]
    return mix(total)


def complete_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold all rows of their keys, from batches sorted by ``key`` (never null)."""
    remembered()
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))
        if last or (rest and rest[-1].column(key)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)
    give_back()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Index of the first row of each run of equal values; rows are sorted by the columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for values in columns:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, value) of all numbers start[i] .. start[i] + count[i] - 1."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) + np.repeat(start - (np.cumsum(count) - count), count)


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose weights add up to about ``limit`` at most (one heavier item stands alone)."""
    ends, low = np.cumsum(weights), 0
    while low < len(weights):
        done = ends[low - 1] if low else 0
        high = max(int(np.searchsorted(ends, done + limit, "right")), low + 1)
        yield slice(low, high)
        low = high


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    cells = padded.reshape(-1, width)
    before = np.minimum.accumulate(cells, axis=1).ravel()
    after = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: n - width + 1], before[width - 1: n])
