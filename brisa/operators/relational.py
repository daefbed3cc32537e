"""Filters, lookups, counts, shares and ranked top-k reports.

All operators are declarative DataFrame plans: filters reach the Parquet scan,
aggregations run partial (map-side) before their shuffle, and dimension lookups
join after the fact rows have been reduced to one row per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, LongType, StructField, StructType

from brisa.sinks import stored


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy.limit`` plans as a per-partition top-k (TakeOrderedAndProject), so only
    k rows per task travel; the rank is then numbered on those k rows alone.
    ``order`` must be total (end it with a unique key) for a deterministic answer.
    """
    order = _cols(order)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _sorted_once(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` sorted and stored with ``_at``: its range's number times 2^33 plus its place in the range.

    Every evaluation of a sort samples its own range bounds, so whatever combines
    places with sizes of ranges must read both from one stored copy.
    """
    return stored(df.orderBy(*_cols(order)).withColumn("_at", F.monotonically_increasing_id()), name)


def _with_offsets(df: DataFrame, part: Column, size: Column) -> DataFrame:
    """Add ``_offset``: the sum of ``size`` over all rows of ranges with a lower number."""
    df = df.withColumn("_part", part)
    sizes = df.groupBy("_part").agg(size.alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    # One row per range: bounded by spark.sql.shuffle.partitions.
    return df.join(F.broadcast(offsets), "_part").drop("_part")


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` without funnelling rows into one task.

    The rows are sorted into ranges and stored once; the place of a row in its
    range plus the sizes of the earlier ranges is its number. Rows that tie are
    numbered in any order, each with its own number.
    """
    ordered = _sorted_once(df, order, "global_rank")
    return (_with_offsets(ordered, F.shiftright("_at", 33), F.count(F.lit(1)))
            .withColumn(rank_col, F.col("_offset") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_at", "_offset"))


def count_by(df: DataFrame, *keys: str, name: str = "n", where: Column | None = None) -> DataFrame:
    """Frequency table: rows per distinct key (nulls form their own group)."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def lookup_counts(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                  name: str = "n") -> DataFrame:
    """Count fact rows per key first, then attach the dimension row of each key.

    Aggregating below the join means only one row per distinct key is shuffled
    into the join, however skewed the fact table is: a key holding a third of all
    rows costs one partial-aggregate row per task.
    """
    counts = fact.where(F.col(fact_key).isNotNull()).groupBy(fact_key).agg(
        F.count(F.lit(1)).alias(name))
    return counts.join(dim, counts[fact_key] == dim[dim_key], "inner")


def top_by_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, label: str,
                  k: int = 10, name: str = "n") -> DataFrame:
    """Top ``k`` dimension labels by number of matching fact rows.

    Counts per key, joins the dimension, then sums per label, so two keys
    sharing a label add up. Ties break on the label.
    """
    joined = lookup_counts(fact, dim, fact_key, dim_key, name)
    per_label = joined.groupBy(label).agg(F.sum(name).alias(name))
    return top_k(per_label, [F.col(name).desc(), F.col(label).asc()], k)


def share_of_total(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Attach each group's share of the grand total.

    The total is a scalar subquery: Spark evaluates it once and folds the value
    into the projection, so no join and no single-partition window is needed.
    """
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.try_divide(F.col(count_col).cast("double"), total))


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete rows where ``predicate`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def strict_range(df: DataFrame, column: str, gt=None, lt=None) -> DataFrame:
    """Rows with ``gt < column < lt``; a missing bound is open; nulls never match."""
    cond = F.col(column).isNotNull()
    if gt is not None:
        cond = cond & (F.col(column) > F.lit(gt))
    if lt is not None:
        cond = cond & (F.col(column) < F.lit(lt))
    return df.where(cond)


def drop_columns_containing(df: DataFrame, text: str) -> DataFrame:
    """Drop every column whose name contains ``text``."""
    return df.drop(*[c for c in df.columns if text in c])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def prefix_sum(df: DataFrame, order: Sequence[Column | str], value: str, out: str = "prefix") -> DataFrame:
    """Running total of ``value`` in ``order`` over all rows, each row's own value included; null counts as 0.

    Like ``global_rank``: every range adds up its own rows as they pass, is stored
    once, and the totals of the earlier ranges are added.
    """
    whole = isinstance(df.schema[value].dataType, IntegralType)
    number = "long" if whole else "double"

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = pc.fill_null(batch.column(value).cast(pa.int64() if whole else pa.float64()), 0).to_numpy()
            upto = total + np.cumsum(values)
            total = upto[-1] if len(upto) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(upto), part)), pa.array(upto), pa.array(values)],
                [*batch.schema.names, "_range", "_local", "_value"])

    schema = StructType([*df.schema.fields, StructField("_range", LongType()),
                         *(StructField(c, LongType() if whole else DoubleType()) for c in ("_local", "_value"))])
    summed = stored(df.orderBy(*_cols(order)).mapInArrow(running, schema), "prefix_sum")
    return (_with_offsets(summed, F.col("_range"), F.sum("_value"))
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast(number))
            .drop("_range", "_local", "_value", "_offset"))


def with_group_values(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join the one row per ``key`` of ``groups``; a null key meets the null group."""
    named = groups.withColumnRenamed(key, "_key")
    return df.join(named, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def rank_within(df: DataFrame, group: str, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """1-based row number within each group in ``order``, without one task per group.

    A global numbering over (group, order) minus the number of rows in earlier
    groups; the per-group counts form a small table of one row per group.
    """
    numbered = global_rank(df, [F.col(group), *_cols(order)], "_global")
    starts = numbered.groupBy(group).agg((F.min("_global") - 1).alias("_start"))
    return (with_group_values(numbered, starts, group)
            .withColumn(rank_col, F.col("_global") - F.col("_start"))
            .drop("_global", "_start"))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A small table stored as one file is scanned by one task; before heavy
    per-row work (tokenising, geometry tests) it is worth one cheap shuffle to
    use every core. Inputs that already arrive in many partitions (any large
    table) are returned unchanged, so no extra shuffle happens at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
