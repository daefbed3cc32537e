"""Labelled feature points: statistics, reproducible splits and folds, nearest
neighbours and the k-NN models, their scores and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.vectors import first_dims
from brisa.operators import selection, stats
from brisa.operators.knn_models import vote, weighted_mean
from brisa.operators.neighbours import knn_join
from brisa.sources.tables import read_table


def _points(spark, base_dir):
    return read_table(spark, base_dir, "labelled_points")


_HASH = "CAST(('0x' || substr(md5('{seed}:' || CAST(point_id AS VARCHAR)), 1, 8)) AS UBIGINT)"

RANDOM_SPLIT_SQL = f"""
SELECT point_id, label, CASE WHEN {_HASH.format(seed=42)} / 4294967296.0 < 0.25 THEN 'test' ELSE 'train' END AS split
FROM labelled_points
"""

STRATIFIED_SPLIT_SQL = f"""
WITH r AS (SELECT point_id, label, row_number() OVER (PARTITION BY label ORDER BY {_HASH.format(seed=13)}, point_id) AS pos,
                  COUNT(*) OVER (PARTITION BY label) AS n FROM labelled_points)
SELECT point_id, label, CASE WHEN pos <= floor(n * 0.3 + 0.5) THEN 'test' ELSE 'train' END AS split FROM r
"""

ASSIGN_FOLDS_SQL = f"""
SELECT point_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY {_HASH.format(seed=13)}, point_id) - 1) % 5 AS INTEGER) AS fold
FROM labelled_points
"""

VECTOR_SUMMARY_SQL = """
SELECT CAST(i - 1 AS INTEGER) AS dim, COUNT(v) AS n, AVG(v) AS mean, VAR_SAMP(v) AS variance,
       COUNT(*) FILTER (WHERE v <> 0) AS nonzeros, MIN(v) AS min, MAX(v) AS max
FROM (SELECT unnest(features) AS v, unnest(range(1, len(features) + 1)) AS i FROM labelled_points) GROUP BY i
"""

PEARSON_MATRIX_SQL = """
WITH c AS (SELECT point_id, unnest(features) AS v, unnest(range(0, len(features))) AS i FROM labelled_points)
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.i AS INTEGER) AS j,
       CASE WHEN stddev_samp(a.v) = 0 OR stddev_samp(b.v) = 0 THEN NULL
            ELSE covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
FROM c a JOIN c b USING (point_id) GROUP BY a.i, b.i
"""

SPEARMAN_MATRIX_SQL = """
WITH c AS (SELECT point_id, unnest(features) AS v, unnest(range(0, len(features))) AS i FROM labelled_points),
r AS (SELECT point_id, i, (rank() OVER (PARTITION BY i ORDER BY v) + COUNT(*) OVER (PARTITION BY i, v) - 1 +
                           rank() OVER (PARTITION BY i ORDER BY v)) / 2.0 AS rk FROM c)
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.i AS INTEGER) AS j,
       CASE WHEN stddev_samp(a.rk) = 0 OR stddev_samp(b.rk) = 0 THEN NULL
            ELSE covar_samp(a.rk, b.rk) / (stddev_samp(a.rk) * stddev_samp(b.rk)) END AS rho
FROM r a JOIN r b USING (point_id) GROUP BY a.i, b.i
"""


# ---- statistics ---------------------------------------------------------------------

def vector_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-dimension count, mean, sample variance, non-zeros, min and max of the features."""
    return stats.vector_summary(_points(spark, base_dir))


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature dimensions (null for a constant one)."""
    return stats.correlation_matrix(_points(spark, base_dir))


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of every pair of dimensions, ties given average ranks."""
    return stats.spearman_matrix(_points(spark, base_dir), "point_id")


def mann_whitney_test(spark: SparkSession, base_dir: str, a: int = 0, b: int = 1) -> DataFrame:
    """Rank test comparing the targets of labels ``a`` and ``b``: both U, z and two-sided p."""
    return stats.mann_whitney(_points(spark, base_dir), "label", "target", a, b)


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features centred and divided by the population deviation of each dimension."""
    return stats.standardize(_points(spark, base_dir)).select("point_id", "label", "scaled")


def pca_projection(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Centred projection on the top ``k`` principal components, with explained shares."""
    return stats.pca_project(_points(spark, base_dir), k=k).select("point_id", "label", "projection", "explained")


# ---- splits and folds --------------------------------------------------------------

def random_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Reproducible unstratified hold-out split."""
    return selection.random_split(_points(spark, base_dir), "point_id", test_fraction, seed).select(
        "point_id", "label", "split")


def stratified_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.3, seed: int = 13) -> DataFrame:
    """Reproducible hold-out split keeping each label's share."""
    return selection.stratified_split(_points(spark, base_dir), "point_id", "label", test_fraction, seed).select(
        "point_id", "label", "split")


def assign_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 13, stratify: bool = True) -> DataFrame:
    """Reproducible assignment to k folds, stratified by label or not."""
    return selection.assign_folds(_points(spark, base_dir), "point_id", k, seed,
                                  "label" if stratify else None).select("point_id", "label", "fold")


# ---- nearest neighbours -------------------------------------------------------------

def _split_parts(points, test_fraction, seed):
    split = selection.random_split(points, "point_id", test_fraction, seed)
    return split.where("split = 'train'"), split.where("split = 'test'")


def knn_neighbours(spark: SparkSession, base_dir: str, k: int = 5, p: float = 2) -> DataFrame:
    """Exact k nearest train points of every test point (random split 0.25, seed 42)."""
    train, test = _split_parts(_points(spark, base_dir), 0.25, 42)
    nn = knn_join(test, train, k, p, carry=["label", "target"])
    return nn.select("query_id", "neighbour_id", "rank", "distance", F.col("label").alias("neighbour_label"),
                     F.col("target").alias("neighbour_target"))


def knn_neighbours_approx(spark: SparkSession, base_dir: str, k: int = 5, probes: int = 8) -> DataFrame:
    """Approximate k nearest train points, probing only the nearest pivot cells."""
    train, test = _split_parts(_points(spark, base_dir), 0.25, 42)
    return knn_join(test, train, k, 2, probes=probes).select("query_id", "neighbour_id", "rank", "distance")


def knn_predictions(train: DataFrame, test: DataFrame, k: int = 5, weights: str = "uniform",
                    p: float = 2, features: str = "features") -> DataFrame:
    """(point_id, label, prediction) for every test row by a k-NN vote."""
    nn = knn_join(test, train, k, p, features=features, carry=["label"])
    predicted = vote(nn, weights)
    return test.select("point_id", "label").join(
        predicted.withColumnRenamed("query_id", "point_id"), "point_id", "left")


def knn_classify(spark: SparkSession, base_dir: str, k: int = 5, weights: str = "uniform", p: float = 2) -> DataFrame:
    """k-NN vote for every test point (random split 0.25, seed 42)."""
    train, test = _split_parts(_points(spark, base_dir), 0.25, 42)
    return knn_predictions(train, test, k, weights, p)


def knn_regress(spark: SparkSession, base_dir: str, k: int = 5, weights: str = "uniform", p: float = 2) -> DataFrame:
    """k-NN mean of neighbour targets for every test point (random split 0.1, seed 13)."""
    train, test = _split_parts(_points(spark, base_dir), 0.1, 13)
    nn = knn_join(test, train, k, p, carry=["target"])
    predicted = weighted_mean(nn, weights).withColumnRenamed("query_id", "point_id")
    return test.select("point_id", "target").join(predicted, "point_id", "left")


def classification_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and error of the default k-NN predictions."""
    return selection.accuracy(knn_classify(spark, base_dir))


def r2_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """R^2 of the default k-NN regression on the test points."""
    return selection.r2_score(knn_regress(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """True-by-predicted counts of the default k-NN predictions with shares per true label."""
    return selection.confusion_matrix(knn_classify(spark, base_dir))


def repeated_holdout_knn(spark: SparkSession, base_dir: str, seeds: int = 10, test_fraction: float = 0.1) -> DataFrame:
    """1-NN accuracy in percent over stratified 90/10 splits for seeds 0..seeds-1, and the mean.

    All splits run as one job: rows are tagged with their seed and the
    neighbour search only pairs rows of the same seed.
    """
    points = _points(spark, base_dir).withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
    tagged = selection.stratified_split(points.withColumn("_stratum", F.struct("seed", "label")),
                                        "point_id", "_stratum", test_fraction, F.col("seed"))
    train, test = tagged.where("split = 'train'"), tagged.where("split = 'test'")
    nn = knn_join(test, train, 1, 2, groups=["seed"], carry=["label"])
    predicted = nn.select("seed", F.col("query_id").alias("point_id"), F.col("label").alias("prediction"))
    scored = test.select("seed", "point_id", "label").join(predicted, ["seed", "point_id"], "left")
    per_seed = scored.groupBy("seed").agg(
        F.count(F.lit(1)).alias("test_rows"),
        (100.0 * F.count_if(F.col("label") == F.col("prediction")) / F.count(F.lit(1))).alias("accuracy_pct"))
    mean = per_seed.select(F.avg("accuracy_pct")).scalar()
    return per_seed.select(F.col("seed").cast("int"), "test_rows", "accuracy_pct", mean.alias("mean_pct"))


GRID_KNN = [(k, w, p) for k in (3, 5, 7) for w in ("uniform", "distance") for p in (1, 2, 3)]


def _setting_votes(nn: DataFrame, settings: list[tuple[int, str]]) -> DataFrame:
    """Votes of every (k, weights) setting from one list of nearest neighbours per query."""
    options = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(w).alias("w")) for k, w in settings])
    expanded = nn.select("*", F.explode(options).alias("s")).where(F.col("rank") <= F.col("s.k"))
    keys = ["s", "group", "query_id"]
    has_zero = F.min("distance").over(Window.partitionBy(*keys)) == 0
    base = F.when(F.col("s.w") == "uniform", F.lit(1.0)).otherwise(F.try_divide(F.lit(1.0), F.col("distance")))
    weight = F.when(has_zero, F.when(F.col("distance") == 0, 1.0).otherwise(0.0)).otherwise(base)
    totals = expanded.withColumn("_w", weight).groupBy(*keys, "label").agg(F.sum("_w").alias("_t"))
    return totals.groupBy(*keys).agg(
        F.max_by(F.col("label"), F.struct(F.col("_t"), -F.col("label"))).alias("prediction"))


def grid_search_knn(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated grid search of k-NN settings; the best is refitted and scored on the test rows.

    For each distance power one neighbour search (7 nearest, all folds at
    once) feeds every (k, weights) setting, scored in a single aggregation.
    """
    points = _points(spark, base_dir)
    split = selection.stratified_split(points, "point_id", "label", 0.3, 13)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    folded = selection.assign_folds(train.drop("split"), "point_id", folds, 13, "label")
    max_k = max(k for k, _, _ in GRID_KNN)
    queries = folded.withColumnRenamed("fold", "group")
    # Every train row is a candidate for the folds other than its own.
    candidates = folded.select("*", F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)),
                                                       lambda f: f != F.col("fold"))).alias("group"))
    truth = queries.select("group", F.col("point_id").alias("query_id"), F.col("label").alias("truth"))
    scores = None
    for p in sorted({p for _, _, p in GRID_KNN}):
        settings = [(k, w) for k, w, pp in GRID_KNN if pp == p]
        nn = knn_join(queries, candidates, max_k, p, groups=["group"], carry=["label"])
        votes = _setting_votes(nn, settings).join(truth, ["group", "query_id"])
        per_fold = votes.groupBy("s", "group").agg(
            F.avg((F.col("truth") == F.col("prediction")).cast("double")).alias("acc"))
        row = per_fold.groupBy("s").agg(F.avg("acc").alias("cv_accuracy")).select(
            F.col("s.k").alias("n_neighbors"), F.col("s.w").alias("weights"), F.lit(p).alias("p"), "cv_accuracy")
        scores = row if scores is None else scores.unionByName(row)
    collected = scores.collect()
    order = {s: i for i, s in enumerate(GRID_KNN)}
    best = max(collected, key=lambda r: (r.cv_accuracy, -order[(r.n_neighbors, r.weights, r.p)]))
    test_pred = knn_predictions(train, test, best.n_neighbors, best.weights, best.p)
    test_acc = test_pred.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).scalar()
    is_best = (F.col("n_neighbors") == best.n_neighbors) & (F.col("weights") == best.weights) & (F.col("p") == best.p)
    scores = spark.createDataFrame(collected, scores.schema)
    return scores.select(F.col("n_neighbors").cast("int"), "weights", F.col("p").cast("int"), "cv_accuracy",
                         is_best.alias("is_best"), F.when(is_best, test_acc).alias("test_accuracy"))


def decision_grid(spark: SparkSession, base_dir: str, steps: int = 100, k: int = 5) -> DataFrame:
    """k-NN predictions (first two features, all points as training) on a steps x steps grid."""
    points = _points(spark, base_dir).withColumn("xy", first_dims("features", 2))
    bounds = points.agg(F.min(F.col("xy")[0]).alias("x0"), F.max(F.col("xy")[0]).alias("x1"),
                        F.min(F.col("xy")[1]).alias("y0"), F.max(F.col("xy")[1]).alias("y1"))
    x0, x1, y0, y1 = (bounds.select(c).scalar() for c in ("x0", "x1", "y0", "y1"))
    grid = (spark.range(steps).select(F.col("id").cast("int").alias("i"))
            .select("i", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("j")))
    span = float(steps - 1)
    grid = grid.select("i", "j", (x0 + F.col("i") * (x1 - x0) / span).alias("x"),
                       (y0 + F.col("j") * (y1 - y0) / span).alias("y"))
    queries = grid.select((F.col("i") * steps + F.col("j")).cast("bigint").alias("point_id"),
                          F.array("x", "y").alias("xy"))
    nn = knn_join(queries, points, k, 2, features="xy", carry=["label"])
    predicted = vote(nn, "uniform").select((F.col("query_id") / steps).cast("int").alias("i"),
                                           (F.col("query_id") % steps).cast("int").alias("j"), "prediction")
    return grid.join(predicted, ["i", "j"]).select("i", "j", "x", "y", "prediction")
