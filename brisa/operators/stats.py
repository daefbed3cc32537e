"""Statistics over feature vectors (``array<double>`` columns) and rank tests.

Moments and co-moments are single-pass aggregates with map-side partial
results; ranks come from counts per distinct value and range-partitioned prefix
sums. Only results of fixed size (a d x d matrix, one row of test statistics)
ever reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from brisa.operators.relational import prefix_sum


def dimensions(df: DataFrame, features: str = "features") -> int:
    """Length of the feature vectors (the largest one seen)."""
    return int(df.select(F.max(F.size(features))).first()[0] or 0)


def vector_summary(df: DataFrame, features: str = "features") -> DataFrame:
    """Per dimension: count, mean, sample variance, non-zeros, min and max."""
    values = df.select(F.posexplode(features).alias("dim", "v"))
    return values.groupBy("dim").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("variance"),
        F.count_if(F.col("v") != 0).alias("nonzeros"), F.min("v").alias("min"), F.max("v").alias("max")
    ).select(F.col("dim").cast("int").alias("dim"), "n", "mean", "variance", "nonzeros", "min", "max")


def covariance(df: DataFrame, features: str = "features", d: int | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, sample covariance matrix) of the feature vectors, in two passes.

    The first pass aggregates the means; the second sums centred cross
    products partition by partition with NumPy on Arrow batches, and Spark adds
    the d x d partial sums. Only the d x d result reaches the driver.
    """
    d = d if d is not None else dimensions(df, features)
    x = [F.col(features)[i] for i in range(d)]
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)]).first()
    n = row["n"]
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(d)])

    def partial(batches):
        acc = np.zeros((d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            centred = np.vstack(pdf[features].to_numpy()) - mean
            acc += centred.T @ centred
        yield pd.DataFrame({"k": np.arange(d * d, dtype=np.int64), "v": acc.ravel()})

    sums = df.select(features).mapInPandas(partial, "k long, v double").groupBy("k").agg(F.sum("v").alias("v"))
    flat = np.zeros(d * d)
    for r in sums.collect():
        flat[r["k"]] = r["v"]
    cov = flat.reshape(d, d) / (n - 1) if n > 1 else np.full((d, d), np.nan)
    return n, mean, cov


def correlation_matrix(df: DataFrame, features: str = "features", d: int | None = None,
                       name: str = "r") -> DataFrame:
    """Pearson correlation of every ordered pair of dimensions as rows (i, j, r).

    A constant dimension gives null, never NaN or an error.
    """
    d = d if d is not None else dimensions(df, features)
    _, _, cov = covariance(df, features, d)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    rows = []
    for i in range(d):
        for j in range(d):
            r = cov[i, j] / (sd[i] * sd[j]) if sd[i] > 0 and sd[j] > 0 and np.isfinite(cov[i, j]) else None
            rows.append((i, j, None if r is None else float(min(1.0, max(-1.0, r)))))
    return df.sparkSession.createDataFrame(rows, f"i int, j int, {name} double")


def average_ranks(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, rank, ties): the average rank of each distinct value within its group.

    Rank 1 is the smallest; tied values share the mean of their positions.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("ties"))
    running = prefix_sum(counts, [F.col(group), F.col(value)], "ties", "_upto")
    starts = counts.groupBy(group).agg(F.sum("ties").alias("_n"))
    starts = starts.select(group, (F.sum("_n").over(Window.orderBy(group)) - F.col("_n")).alias("_before"))
    ranked = running.join(starts, group).withColumn(
        "rank", (F.col("_upto") - F.col("_before") - F.col("ties")) + (F.col("ties") + 1) / 2.0)
    return ranked.select(group, value, "rank", "ties")


def spearman_matrix(df: DataFrame, id_col: str, features: str = "features", d: int | None = None) -> DataFrame:
    """Rank correlation of every pair of dimensions; ties get average ranks."""
    d = d if d is not None else dimensions(df, features)
    cells = df.select(id_col, F.posexplode(features).alias("dim", "v"))
    ranks = average_ranks(cells, "dim", "v")
    ranked = cells.join(ranks, ["dim", "v"])
    vectors = ranked.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("dim", "rank"))).alias("m"))
    arrays = vectors.select(F.array(*[F.col("m")[i] for i in range(d)]).alias("ranks"))
    return correlation_matrix(arrays, "ranks", d, "rho")


@pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """P(|Z| >= z) for a standard normal Z."""
    return z.map(lambda v: math.erfc(v / math.sqrt(2.0)) if v is not None and not np.isnan(v) else None)


def mann_whitney(df: DataFrame, group: str, value: str, a, b) -> DataFrame:
    """Two-sample rank test of ``value`` between groups ``a`` and ``b``.

    u_a = rank sum of A - m(m+1)/2, u_b = mn - u_a; z uses the tie-corrected
    variance and a continuity correction; p is two-sided normal.
    """
    pooled = df.where(F.col(group).isin([a, b])).select(
        F.lit(0).alias("_all"), F.col(value).alias("v"), (F.col(group) == a).alias("_is_a"))
    per_value = pooled.groupBy("_all", "v").agg(F.count_if("_is_a").alias("na"), F.count(F.lit(1)).alias("t"))
    ranks = average_ranks(pooled.select("_all", "v"), "_all", "v")
    joined = per_value.join(ranks.select("_all", "v", "rank"), ["_all", "v"])
    sums = joined.agg(F.sum(F.col("na") * F.col("rank")).alias("ra"), F.sum("na").alias("m"),
                      F.sum(F.col("t") - F.col("na")).alias("n"),
                      F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("tie"))
    m, n = F.col("m").cast("double"), F.col("n").cast("double")
    big_n = m + n
    u_a = F.col("ra") - m * (m + 1) / 2
    s2 = m * n / 12 * ((big_n + 1) - F.col("tie") / (big_n * (big_n - 1)))
    z = F.try_divide(F.abs(u_a - m * n / 2) - 0.5, F.sqrt(s2))
    stats = sums.select(u_a.alias("u_a"), (m * n - u_a).alias("u_b"), z.alias("z"),
                        F.col("m").alias("n_a"), F.col("n").alias("n_b"))
    return stats.select("u_a", "u_b", "z", normal_two_sided_p("z").alias("p_value"), "n_a", "n_b")


def column_moments(df: DataFrame, features: str, d: int) -> tuple[list[float], list[float]]:
    """Mean and population deviation of every dimension (a fitted model: 2d numbers)."""
    x = [F.col(features)[i] for i in range(d)]
    row = df.agg(F.array(*[F.avg(v) for v in x]).alias("mean"),
                 F.array(*[F.stddev_pop(v) for v in x]).alias("std")).first()
    return [m or 0.0 for m in row["mean"]], [s or 0.0 for s in row["std"]]


def standardize(df: DataFrame, features: str = "features", out: str = "scaled") -> DataFrame:
    """(x - mean) / population deviation per dimension; 0 where the deviation is 0."""
    d = dimensions(df, features)
    mean, std = column_moments(df, features, d)
    mean_col = F.array(*[F.lit(float(m)) for m in mean])
    inv_col = F.array(*[F.lit(1.0 / s if s else 0.0) for s in std])
    scaled = F.transform(F.col(features), lambda v, i: (v - F.element_at(mean_col, i + 1)) * F.element_at(inv_col, i + 1))
    return df.withColumn(out, scaled)


def principal_components(df: DataFrame, features: str = "features", k: int = 2):
    """Top ``k`` unit eigenvectors of the covariance matrix, signs fixed, and explained shares.

    The covariance matrix (d x d) is aggregated by Spark; only it reaches the
    driver, where a symmetric eigen-decomposition gives the components.
    """
    d = dimensions(df, features)
    x = [F.col(features)[i] for i in range(d)]
    row = df.agg(*[F.covar_samp(x[i], x[j]).alias(f"c_{i}_{j}") for i in range(d) for j in range(i, d)],
                 *[F.avg(v).alias(f"m_{i}") for i, v in enumerate(x)]).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    mean = [row[f"m_{i}"] or 0.0 for i in range(d)]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(c) for c in v])
    total = float(values.sum())
    explained = [float(values[i]) / total if total else None for i in order]
    return mean, comps, explained


def pca_project(df: DataFrame, features: str = "features", k: int = 2) -> DataFrame:
    """Centred projection on the top ``k`` components, plus each component's explained share."""
    mean, comps, explained = principal_components(df, features, k)
    centred = [F.col(features)[i] - F.lit(m) for i, m in enumerate(mean)]
    proj = F.array(*[sum((c * F.lit(w) for c, w in zip(centred, comp)), F.lit(0.0)) for comp in comps])
    return df.withColumn("projection", proj).withColumn(
        "explained", F.array(*[F.lit(e).cast("double") for e in explained]))
