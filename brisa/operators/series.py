"""Correlation of aligned series and distances between profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pearson(x, y):
    """Pearson correlation as sample covariance over the product of sample deviations.

    Null, never NaN or an error, when either series is constant.
    """
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pairwise_correlation(cells: DataFrame, series: str, align: str, value: str,
                         by: Sequence[str] = ()) -> DataFrame:
    """Correlation of every ordered pair of series (a = b included) over shared points.

    Series are aligned on ``align`` (never by position). The self-join on the
    alignment key pairs the few series of one point with each other, so its
    size is points x series^2 per group in ``by``.
    """
    by = list(by)
    a = cells.select(*by, align, F.col(series).alias("series_a"), F.col(value).alias("x"))
    b = cells.select(*by, align, F.col(series).alias("series_b"), F.col(value).alias("y"))
    pairs = a.join(b, by + [align])
    return pairs.groupBy(*by, "series_a", "series_b").agg(
        pearson(F.col("x").cast("double"), F.col("y").cast("double")).alias("r"),
        F.count(F.lit(1)).alias("points"))


def profile_distances(cells: DataFrame, item: str, coord: str, value: str) -> DataFrame:
    """Euclidean distance between the profiles of every unordered pair a < b of items.

    Profiles are zero-filled vectors over ``coord``; joining on the coordinate
    pairs items only where they share it, which with zero-filled cells is all.
    """
    a = cells.select(F.col(item).alias("a"), coord, F.col(value).alias("va"))
    b = cells.select(F.col(item).alias("b"), coord, F.col(value).alias("vb"))
    pairs = a.join(b, coord).where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(
        F.sqrt(F.sum(F.pow(F.col("va") - F.col("vb"), 2))).alias("distance"))
