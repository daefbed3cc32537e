"""Sets of 64-bit keys in a fixed number of bits, small enough for every task.

A set never misses a key of its own and holds some others by chance, so it only
saves work. Its size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.blocks import mix

BITS = 27


def _bit(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(64 - BITS)).astype(np.int64)


def held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in the set, or seems to be."""
    bit = _bit(keys)
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def bit_set(df: DataFrame, column: str) -> np.ndarray:
    """The set of the keys in a long column, put together in Spark; at most 2^BITS / 64 numbers reach the driver."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _bit(batch.column(column).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bit >> 6), pa.array((np.uint64(1) << (bit & 63).astype(np.uint64)).view(np.int64))], ["place", "bits"])

    found = df.select(column).mapInArrow(places, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << BITS - 6, np.int64)
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)
