"""Hold-out splits, cross-validation folds and prediction scores.

Splits are keyed on a hash of (seed, id), so membership never depends on
partitioning. Ordering within a label uses ``rank_within``, which numbers rows
through range partitioning rather than one task per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.functions.hashing import seeded_hash, unit_hash
from brisa.operators.relational import global_rank, rank_within, with_group_values


def random_split(df: DataFrame, id_col: str, test_fraction: float, seed: int) -> DataFrame:
    """Add ``split``: 'test' when hash(seed, id) / 2^32 < test_fraction, else 'train'."""
    return df.withColumn("split", F.when(unit_hash(seed, id_col) < test_fraction, "test").otherwise("train"))


def stratified_split(df: DataFrame, id_col: str, label: str, test_fraction: float, seed: int) -> DataFrame:
    """Add ``split`` so that each label sends exactly round(fraction x size) rows to test.

    Within a label rows are ordered by (hash, id); halves round up.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, id_col))
    ranked = rank_within(hashed, label, [F.col("_h"), F.col(id_col)], "_pos")
    sizes = ranked.groupBy(label).agg(F.floor(F.count(F.lit(1)) * F.lit(test_fraction) + 0.5).alias("_t"))
    return (with_group_values(ranked, sizes, label)
            .withColumn("split", F.when(F.col("_pos") <= F.col("_t"), "test").otherwise("train"))
            .drop("_h", "_pos", "_t"))


def assign_folds(df: DataFrame, id_col: str, k: int, seed: int, label: str | None = None) -> DataFrame:
    """Add ``fold`` = (rank by (hash, id), within the label when given) mod k."""
    hashed = df.withColumn("_h", seeded_hash(seed, id_col))
    order = [F.col("_h"), F.col(id_col)]
    if label:
        ranked = rank_within(hashed, label, order, "_pos")
    else:
        ranked = global_rank(hashed, order, "_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_pos")


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, correct rows, accuracy and error (null on no rows)."""
    agg = predictions.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col(label) == F.col(prediction)).alias("correct"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("rows"))
    return agg.select("rows", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


def r2_score(predictions: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """Rows, residual and total sums of squares, and 1 - SSE / SST (null when SST = 0)."""
    agg = predictions.agg(F.count(F.lit(1)).alias("rows"),
                          F.sum(F.pow(F.col(target) - F.col(prediction), 2)).alias("sse"),
                          (F.var_pop(target) * F.count(target)).alias("sst"))
    return agg.withColumn("r2", F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst")))


def confusion_matrix(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per (true, predicted) over every pair of labels seen, with shares of the true label."""
    counts = predictions.groupBy(F.col(label).alias("true_label"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    seen = predictions.select(F.col(label).alias("l")).union(predictions.select(F.col(prediction).alias("l")))
    labels = seen.where(F.col("l").isNotNull()).distinct().select(F.sort_array(F.collect_list("l"))).scalar()
    grid = (predictions.sparkSession.range(1).select(F.explode(labels).alias("true_label"))
            .select("true_label", F.explode(labels).alias("predicted")))
    cells = (counts.unionByName(grid.withColumn("n", F.lit(0).cast("bigint")))
             .groupBy("true_label", "predicted").agg(F.sum("n").alias("n")))
    return cells.withColumn("share", F.try_divide(
        F.col("n").cast("double"), F.sum("n").over(Window.partitionBy("true_label"))))
