"""Zero-filled count grids, margins, percentile cuts and in-group rescaling.

Grids are built without joins: a small dimension (the districts, the buckets)
is attached to each row of the other side as a size-checked array and
exploded, and the missing cells are filled by a union with zero rows followed
by one aggregation. Every aggregation combines map-side first, so a hot key
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension attached to rows as an array (same cap as Spark's pivot).
MAX_DIMENSION_VALUES = 10000


def dimension_values(df: DataFrame, column: str, limit: int = MAX_DIMENSION_VALUES) -> Column:
    """Sorted distinct non-null values of ``column`` as one array-valued scalar.

    At most ``limit`` + 1 values are ever collected; more than ``limit`` fails
    the job instead of building an unbounded array.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1)
    collected = values.select(F.sort_array(F.collect_list(column))).scalar()
    return F.when(F.size(collected) <= limit, collected).otherwise(
        F.raise_error(F.lit(f"dimension {column} has more than {limit} values")))


def zero_filled(counts: DataFrame, grid: DataFrame, keys: Sequence[str], value: str = "n") -> DataFrame:
    """Counts on every cell of ``grid``: cells without a count get 0.

    ``counts`` must only hold cells that are in ``grid``. A union with the zero
    cells and one sum replaces an outer join. The cells are shuffled after the
    union: its own partitioning may change while the query runs, when a join
    below it turns into a broadcast, and a later join would then not fit it.
    """
    zeros = grid.select(*keys, F.lit(0).cast("bigint").alias(value))
    return (counts.select(*keys, F.col(value).cast("bigint").alias(value)).unionByName(zeros)
            .repartition(*keys).groupBy(*keys).agg(F.sum(value).alias(value)))


def crosstab(df: DataFrame, row: str, col: str, value: str = "n",
             columns: Column | None = None) -> DataFrame:
    """Zero-filled long crosstab: one row per (row value, column value) seen.

    ``columns`` is the array of column values to fill; by default the distinct
    values of ``col`` in ``df``.
    """
    columns = dimension_values(df, col) if columns is None else columns
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(value))
    grid = counts.select(row).distinct().select(row, F.explode(columns).alias(col))
    return zero_filled(counts, grid, [row, col], value)


def percentile_cut(totals: DataFrame, column: str, pct: float) -> Column:
    """The exact ``pct``-th percentile of ``column`` (linear interpolation) as a scalar."""
    return totals.select(F.percentile(F.col(column), F.lit(pct / 100.0))).scalar()


def above_own_cut(counts: DataFrame, group: str, pct: float, value: str = "n") -> DataFrame:
    """Rows whose value is strictly above the ``pct``-th percentile of their own group.

    The percentile interpolates linearly at position pct / 100 * (m - 1) of the m
    ascending values; the division comes last, so whole positions stay whole.
    """
    w = Window.partitionBy(group)
    at = F.row_number().over(w.orderBy(value)) - 1
    position = F.lit(pct) * (F.count(F.lit(1)).over(w) - 1) / 100
    placed = counts.withColumns({"_at": at, "_position": position})
    low = F.max(F.when(F.col("_at") == F.floor("_position"), F.col(value))).over(w)
    high = F.max(F.when(F.col("_at") == F.ceil("_position"), F.col(value))).over(w)
    cut = low + (F.col("_position") - F.floor("_position")) * (high - low)
    return placed.withColumn("_cut", cut).where(F.col(value) > F.col("_cut")).select(counts.columns)


def scaled_within(cells: DataFrame, group: str, value: str = "n", out: str = "scaled") -> DataFrame:
    """(v - min) / (max - min) within each group; null when the group is constant."""
    w = Window.partitionBy(group)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    return cells.withColumn(out, F.try_divide((F.col(value) - lo).cast("double"), hi - lo))


def zscore_within(cells: DataFrame, group: str, value: str = "n", out: str = "z") -> DataFrame:
    """(v - mean) / sample deviation within each group; null when the deviation is 0 or undefined."""
    w = Window.partitionBy(group)
    return cells.withColumn(out, F.try_divide(F.col(value) - F.avg(value).over(w),
                                              F.stddev_samp(value).over(w)))


def share_within(cells: DataFrame, group: str, value: str = "n", out: str = "share") -> DataFrame:
    """Each cell's share of its group's sum; null when the sum is 0."""
    return cells.withColumn(out, F.try_divide(F.col(value).cast("double"),
                                              F.sum(value).over(Window.partitionBy(group))))
