"""Trained models on the labelled points: naive Bayes, forest, tree, kernel SVM
and SVR, neural network, boosting, k-means, DBSCAN and the silhouette score."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.vectors import first_dims
from brisa.operators import selection
from brisa.operators.bayes import fit_gaussian_nb, skewed_priors
from brisa.operators.boosting import adaboost_nb
from brisa.operators.clustering import dbscan, silhouette
from brisa.operators.kernels import fit_ls_svc, fit_nystroem, fit_svr
from brisa.operators.learners import decision_tree, kmeans, logistic_regression, random_forest, test_error
from brisa.operators.mlp import fit_mlp, predict_mlp
from brisa.operators.stats import mann_whitney, standardize
from brisa.sources.tables import read_table


def _points(spark, base_dir):
    return read_table(spark, base_dir, "labelled_points")


def _stratified(spark, base_dir, fraction=0.3, seed=13):
    split = selection.stratified_split(_points(spark, base_dir), "point_id", "label", fraction, seed)
    return split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")


def _random(spark, base_dir, fraction, seed):
    split = selection.random_split(_points(spark, base_dir), "point_id", fraction, seed)
    return split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")


def gaussian_nb_classify(spark: SparkSession, base_dir: str, priors: str = "uniform",
                         favoured: int | None = None) -> DataFrame:
    """Gaussian naive Bayes with uniform priors, or 0.9 on ``favoured`` and the rest shared."""
    train, test = _stratified(spark, base_dir)
    if favoured is not None:
        labels = sorted(r[0] for r in train.select("label").distinct().collect())
        priors = skewed_priors(labels, favoured)
    model = fit_gaussian_nb(train, priors=priors)
    return test.select("point_id", "label", model.predict("features").alias("prediction"))


def random_forest_classify(spark: SparkSession, base_dir: str, trees: int = 30) -> DataFrame:
    """Random forest of 30 trees on the 75 % train part; the test error is logged."""
    train, test = _random(spark, base_dir, 0.25, 42)
    predictions = random_forest(train, test, trees).select("point_id", "label", "prediction")
    test_error(predictions)
    return predictions


def decision_tree_classify(spark: SparkSession, base_dir: str, impurity: str = "gini", max_depth: int = 3,
                           min_samples_split: int = 2) -> DataFrame:
    """Decision tree (Gini or entropy) of bounded depth."""
    train, test = _stratified(spark, base_dir)
    return decision_tree(train, test, impurity, max_depth, min_samples_split).select("point_id", "label", "prediction")


def classifier_error_comparison(spark: SparkSession, base_dir: str, splits: int = 19,
                                test_fraction: float = 0.3, parallelism: int = 4) -> DataFrame:
    """Test errors of a decision tree and a logistic regression over repeated splits, and a rank test between them.

    ``parallelism`` splits are trained at a time.
    """
    def errors_of(seed: int) -> tuple:
        train, test = (part.select("label", "features").persist()
                       for part in _stratified(spark, base_dir, test_fraction, seed))
        found = (seed, test.count(), test_error(decision_tree(train, test, max_depth=10)),
                 test_error(logistic_regression(train, test)))
        train.unpersist()
        test.unpersist()
        return found

    with ThreadPoolExecutor(parallelism) as pool:
        rows = list(pool.map(errors_of, range(1, splits + 1)))
    errors = spark.createDataFrame(rows, "seed int, test_rows bigint, tree_error double, logistic_error double")
    samples = errors.select(F.explode(F.array(
        F.struct(F.lit("tree").alias("model"), F.col("tree_error").alias("error")),
        F.struct(F.lit("logistic").alias("model"), F.col("logistic_error").alias("error")))).alias("s")).select("s.*")
    test = mann_whitney(samples, "model", "error", "tree", "logistic").first()
    return errors.select("*", *(F.lit(test[source]).cast("double").alias(name) for source, name in (
        ("u_a", "u_tree"), ("u_b", "u_logistic"), ("z", "z"), ("p_value", "p_value"))))


def kernel_svc_classify(spark: SparkSession, base_dir: str, kernel: str = "rbf", c: float = 1.0,
                        gamma="scale", degree: int = 3, landmarks: int = 300) -> DataFrame:
    """Kernel SVM (least-squares, one label against the rest) on Nystroem features."""
    train, test = _stratified(spark, base_dir)
    fmap = fit_nystroem(train, "features", kernel, gamma, degree, landmarks=landmarks)
    model = fit_ls_svc(train, fmap, c=c)
    return model.predict(test.select("point_id", "label", "features"), "features").select(
        "point_id", "label", "prediction")


def _svr_predictions(train, test, c, epsilon, gamma, landmarks=300):
    fmap = fit_nystroem(train, "features", "rbf", gamma, landmarks=landmarks)
    model = fit_svr(train, fmap, c=c, epsilon=epsilon)
    return model.predict(test.select("point_id", "target", "features"), "features").select(
        "point_id", "target", "prediction")


def kernel_svr_regress(spark: SparkSession, base_dir: str, c: float = 1.0, epsilon: float = 0.8,
                       gamma="scale") -> DataFrame:
    """RBF support-vector regression (squared epsilon-insensitive loss) on Nystroem features."""
    train, test = _random(spark, base_dir, 0.1, 13)
    return _svr_predictions(train, test, c, epsilon, gamma)


GRID_SVR = [(1.0, 0.8, "scale")]


def grid_search_svr(spark: SparkSession, base_dir: str, folds: int = 5, grid=GRID_SVR) -> DataFrame:
    """5-fold search of SVR settings by mean R^2; the best is refitted and scored on the test rows."""
    train, test = _random(spark, base_dir, 0.1, 13)
    folded = selection.assign_folds(train, "point_id", folds, 13).checkpoint(eager=True)
    results = []
    for c, eps, gamma in grid:
        scores = []
        for f in range(folds):
            fit_rows = folded.where(F.col("fold") != f).drop("fold")
            held = folded.where(F.col("fold") == f).drop("fold")
            r2 = selection.r2_score(_svr_predictions(fit_rows, held, c, eps, gamma)).first()["r2"]
            scores.append(r2)
        results.append((c, eps, gamma, sum(scores) / len(scores)))
    best = max(range(len(results)), key=lambda i: (results[i][3], -i))
    c, eps, gamma, _ = results[best]
    test_r2 = selection.r2_score(_svr_predictions(train, test, c, eps, gamma)).first()["r2"]
    rows = [(float(c), float(e), str(g), float(cv), i == best, test_r2 if i == best else None)
            for i, (c, e, g, cv) in enumerate(results)]
    return spark.createDataFrame(rows, "C double, epsilon double, gamma string, cv_r2 double, "
                                       "is_best boolean, test_r2 double")


def mlp_classify(spark: SparkSession, base_dir: str, hidden=(100,), activation: str = "relu") -> DataFrame:
    """Feed-forward network (softmax output) trained by parameter averaging over partitions."""
    train, test = _stratified(spark, base_dir)
    net = fit_mlp(train, hidden=tuple(hidden), activation=activation)
    return predict_mlp(net, test.select("point_id", "label", "features")).select("point_id", "label", "prediction")


def adaboost_nb_classify(spark: SparkSession, base_dir: str, rounds: int = 30, variant: str = "SAMME.R") -> DataFrame:
    """Boosted Gaussian naive Bayes over ``rounds`` rounds."""
    train, test = _stratified(spark, base_dir)
    return adaboost_nb(train, test.select("point_id", "label", "features"), rounds, variant).select(
        "point_id", "label", "prediction")


def kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 10, dims: int | None = 2,
                    standardise: bool = False, seed: int = 1) -> DataFrame:
    """k-means cluster of every point and its distance to the centre."""
    points = _points(spark, base_dir)
    if standardise:
        points = standardize(points).withColumn("features", F.col("scaled"))
    if dims:
        points = points.withColumn("features", first_dims("features", dims))
    return kmeans(points, k, seed).select("point_id", "cluster", "distance")


def dbscan_clusters(spark: SparkSession, base_dir: str, eps: float = 0.2, min_samples: int = 5,
                    dims: int = 2) -> DataFrame:
    """DBSCAN over the first ``dims`` feature dimensions; noise is -1."""
    points = _points(spark, base_dir).withColumn("xy", first_dims("features", dims))
    return dbscan(points, "point_id", "xy", eps, min_samples)


def silhouette_score(spark: SparkSession, base_dir: str, cluster_source: str = "dbscan") -> DataFrame:
    """Mean silhouette (first two dimensions) of the DBSCAN clustering, or of the labels."""
    points = _points(spark, base_dir).withColumn("xy", first_dims("features", 2))
    if cluster_source == "dbscan":
        clusters = dbscan(points, "point_id", "xy")
        points = points.join(clusters.select("point_id", F.col("cluster").alias("group")), "point_id")
    else:
        points = points.withColumn("group", F.col(cluster_source).cast("bigint"))
    return silhouette(points, "group", "xy")


def kmeans_silhouette(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Mean silhouette (first two dimensions) of the k-means clustering, to compare choices of k."""
    points = _points(spark, base_dir).withColumn("xy", first_dims("features", 2))
    clusters = kmeans(points.withColumn("features", F.col("xy")), k, seed).select(
        "point_id", F.col("cluster").cast("bigint").alias("group"))
    return silhouette(points.join(clusters, "point_id"), "group", "xy")
