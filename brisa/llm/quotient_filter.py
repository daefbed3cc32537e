"""Lossless compact counters for 128-bit keys.

Keys are spread by an invertible permutation. The first bits of a spread key (its
quotient) are told by its place in the filter, the others (its remainder) are kept
in full, so the key can be had back. Filters are sorted and merge like sorted runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from brisa.llm.blocks import mix, run_starts

SCHEMA = "shard long, quotient_bits int, runs binary, remainders binary, low binary, counts binary, large_counts binary"
_ARROW = pa.schema([("shard", pa.int64()), ("quotient_bits", pa.int32()),
                    *((name, pa.binary()) for name in ("runs", "remainders", "low", "counts", "large_counts"))])
_LARGE = 255               # counts from here on are kept apart


def spread(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Permute 128-bit keys, given as two halves; doing it again gives the keys back."""
    low = low ^ mix(high)
    high = high ^ mix(low)
    return high, low ^ mix(high)


@dataclass
class QuotientFilter:
    """Distinct spread keys in ascending order with their counts."""

    high: np.ndarray
    low: np.ndarray
    count: np.ndarray

    @classmethod
    def merged(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        high, low, count = (np.concatenate([getattr(f, name) for f in filters]) for name in ("high", "low", "count"))
        order = np.lexsort((low, high))
        high, low, count = high[order], low[order], count[order]
        first = run_starts(high, low) if len(high) else np.zeros(0, np.int64)
        return cls(high[first], low[first], np.add.reduceat(count, first) if len(first) else count)

    @classmethod
    def counting(cls, high: np.ndarray, low: np.ndarray) -> "QuotientFilter":
        """Occurrences of each key."""
        return cls.merged([cls(*spread(high, low), np.ones(len(high), np.int64))])

    def __len__(self) -> int:
        return len(self.high)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        return spread(self.high, self.low)

    def shards(self, bits: int) -> Iterator[tuple]:
        """Stored form of the filter by the first ``bits`` of the keys, as rows of ``SCHEMA``."""
        shard = self.high >> np.uint64(64 - bits) if bits else np.zeros(len(self), np.uint64)
        first = run_starts(shard) if len(self) else []
        for a, b in zip(first, [*first[1:], len(self)]):
            own = max((b - a).item().bit_length() - 1, 0)      # about one key for each quotient
            rest = self.high[a:b] << np.uint64(bits)
            quotient = (rest >> np.uint64(64 - own)).astype(np.int64) if own else np.zeros(b - a, np.int64)
            remainder = (self.high[a:b] & np.uint64((1 << 64 - bits - own) - 1)).view(np.uint8).reshape(-1, 8)
            count = self.count[a:b]
            yield (int(shard[a]), own, np.bincount(quotient, minlength=1 << own).astype(np.uint32).tobytes() if own else b"",
                   remainder[:, :-(-(64 - bits - own) // 8)].tobytes(), self.low[a:b].tobytes(),
                   np.minimum(count, _LARGE).astype(np.uint8).tobytes(), count[count >= _LARGE].tobytes())

    @classmethod
    def from_row(cls, bits: int, shard: int, own: int, runs: bytes, remainders: bytes, low: bytes, counts: bytes,
                 large_counts: bytes) -> "QuotientFilter":
        width = -(-(64 - bits - own) // 8)
        count = np.frombuffer(counts, np.uint8).astype(np.int64)
        count[count == _LARGE] = np.frombuffer(large_counts, np.int64)
        high = np.zeros((len(count), 8), np.uint8)
        high[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
        high = high.view(np.uint64).ravel()
        if own:
            high = high | np.repeat(np.arange(1 << own, dtype=np.uint64), np.frombuffer(runs, np.uint32)) << np.uint64(64 - bits - own)
        if bits:
            high = high | np.uint64(shard << 64 - bits)
        return cls(high, np.frombuffer(low, np.uint64), count)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
