"""Reproducible per-row pseudo-random numbers from a seed and a row id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed, id_col) -> Column:
    """First 8 hex digits of MD5('<seed>:<id>') as an unsigned 32-bit integer (bigint).

    Depends only on the seed and the id, so it is the same on every partitioning
    and in any engine with MD5.
    """
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(seed, id_col) -> Column:
    """``seeded_hash`` scaled to [0, 1)."""
    return seeded_hash(seed, id_col) / F.lit(float(2 ** 32))
