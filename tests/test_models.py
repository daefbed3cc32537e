import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from brisa.plans import models as plan


def _acc(df):
    return df.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def test_gaussian_nb(spark, sf001):
    df = plan.gaussian_nb_classify(spark, sf001)
    assert _acc(df) >= 0.9
    skewed = plan.gaussian_nb_classify(spark, sf001, favoured=0)
    assert skewed.where("prediction = 0").count() >= df.where("prediction = 0").count()


def test_gaussian_nb_against_numpy(spark, sf001):
    from brisa.operators import selection
    pts = spark.read.parquet(os.path.join(sf001, "labelled_points.parquet"))
    split = selection.stratified_split(pts, "point_id", "label", 0.3, 13).collect()
    tr = [r for r in split if r.split == "train"]
    te = [r for r in split if r.split == "test"]
    X = np.array([r.features for r in tr]); y = np.array([r.label for r in tr])
    eps = 1e-9 * X.var(0).max()
    labels = sorted(set(y))
    mu = np.array([X[y == c].mean(0) for c in labels]); var = np.array([X[y == c].var(0) + eps for c in labels])
    Xt = np.array([r.features for r in te])
    jll = -0.5 * np.log(2 * np.pi * var).sum(1)[None, :] - 0.5 * (((Xt[:, None, :] - mu[None]) ** 2) / var[None]).sum(2)
    want = {r.point_id: labels[i] for r, i in zip(te, jll.argmax(1))}
    got = {r.point_id: r.prediction for r in plan.gaussian_nb_classify(spark, sf001).collect()}
    assert got == want


def test_forest_and_tree(spark, sf001):
    assert _acc(plan.random_forest_classify(spark, sf001)) >= 0.9
    assert _acc(plan.decision_tree_classify(spark, sf001)) >= 0.6
    assert _acc(plan.decision_tree_classify(spark, sf001, max_depth=10)) >= 0.9
    assert plan.decision_tree_classify(spark, sf001, impurity="entropy", min_samples_split=16).count() > 0


def test_kernel_svc(spark, sf001):
    assert _acc(plan.kernel_svc_classify(spark, sf001)) >= 0.9
    for kernel in ("poly", "sigmoid"):
        assert plan.kernel_svc_classify(spark, sf001, kernel=kernel, degree=2).count() > 0


def test_kernel_svr(spark, sf001):
    from brisa.operators.selection import r2_score
    assert r2_score(plan.kernel_svr_regress(spark, sf001)).first().r2 >= 0.5


def test_grid_search_svr(spark, sf001):
    rows = plan.grid_search_svr(spark, sf001).collect()
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].test_r2 >= 0.5


def test_mlp(spark, sf001):
    assert _acc(plan.mlp_classify(spark, sf001)) >= 0.9
    assert plan.mlp_classify(spark, sf001, hidden=(10, 10, 10), activation="tanh").count() > 0


def test_adaboost(spark, sf001):
    assert _acc(plan.adaboost_nb_classify(spark, sf001)) >= 0.85
    assert plan.adaboost_nb_classify(spark, sf001, rounds=5, variant="SAMME").count() > 0


def test_kmeans_purity(spark, sf001):
    df = plan.kmeans_clusters(spark, sf001)
    pts = spark.read.parquet(os.path.join(sf001, "labelled_points.parquet"))
    joined = df.join(pts, "point_id").groupBy("cluster", "label").count()
    best = joined.groupBy("cluster").agg(F.max("count").alias("m")).agg(F.sum("m")).first()[0]
    assert best / pts.count() >= 0.8


def _brute_dbscan(ids, X, eps, min_samples):
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    nb = D <= eps
    core = nb.sum(1) >= min_samples
    label = {}
    for i in np.argsort(ids):
        if not core[i] or i in label:
            continue
        stack, comp = [i], []
        seen = {i}
        while stack:
            j = stack.pop()
            comp.append(j)
            for t in np.where(nb[j] & core)[0]:
                if t not in seen:
                    seen.add(t); stack.append(t)
        cid = min(ids[j] for j in comp)
        for j in comp:
            label[j] = cid
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[ids[i]] = (label[i], True)
        else:
            near = [label[j] for j in np.where(nb[i] & core)[0]]
            out[ids[i]] = (min(near) if near else -1, False)
    return out


@pytest.mark.parametrize("eps,min_samples", [(0.2, 5), (0.5, 3), (0.1, 5)])
def test_dbscan_against_brute_force(spark, sf001, eps, min_samples):
    pts = spark.read.parquet(os.path.join(sf001, "labelled_points.parquet")).orderBy("point_id").collect()
    ids = np.array([r.point_id for r in pts]); X = np.array([r.features[:2] for r in pts])
    want = _brute_dbscan(ids, X, eps, min_samples)
    got = {r.point_id: (r.cluster, r.is_core) for r in plan.dbscan_clusters(spark, sf001, eps, min_samples).collect()}
    assert got == want


def _brute_silhouette(X, lab):
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    s = []
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0); continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_within_tolerance(spark, sf001):
    pts = spark.read.parquet(os.path.join(sf001, "labelled_points.parquet")).orderBy("point_id").collect()
    X = np.array([r.features[:2] for r in pts]); lab = np.array([r.label for r in pts])
    got = plan.silhouette_score(spark, sf001, cluster_source="label").first()
    assert abs(got.silhouette - _brute_silhouette(X, lab)) <= 0.005
    assert got.points == len(pts) and got.clusters == len(set(lab))
    cl = {r.point_id: r.cluster for r in plan.dbscan_clusters(spark, sf001).collect()}
    lab2 = np.array([cl[r.point_id] for r in pts])
    got2 = plan.silhouette_score(spark, sf001).first()
    assert abs(got2.silhouette - _brute_silhouette(X, lab2)) <= 0.005


def test_kmeans_silhouette(spark, sf001):
    row = plan.kmeans_silhouette(spark, sf001).first()
    assert row.points == 500 and row.clusters == 10 and -1 <= row.silhouette <= 1


def test_dbscan_three_dimensions_against_brute_force(spark, sf001):
    pts = spark.read.parquet(os.path.join(sf001, "labelled_points.parquet")).orderBy("point_id").collect()
    ids = np.array([r.point_id for r in pts]); X = np.array([r.features[:3] for r in pts])
    want = _brute_dbscan(ids, X, 0.6, 5)
    got = {r.point_id: (r.cluster, r.is_core) for r in plan.dbscan_clusters(spark, sf001, 0.6, 5, dims=3).collect()}
    assert got == want


def test_classifier_error_comparison(spark, sf001):
    rows = plan.classifier_error_comparison(spark, sf001, splits=3).collect()
    assert [r.seed for r in rows] == [1, 2, 3]
    for r in rows:
        better = sum((x.tree_error > y.logistic_error) + (x.tree_error == y.logistic_error) / 2
                     for x in rows for y in rows)
        assert (r.u_tree, r.u_logistic) == (better, 9 - better)
        assert max(r.tree_error, r.logistic_error) <= 0.2
