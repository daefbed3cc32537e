import math
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisa.operators import stats
from brisa.plans import points as plan
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["random_split", "stratified_split", "assign_folds", "vector_summary",
                                  "pearson_matrix", "spearman_matrix"])
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(plan, name)(spark, sf001), sf001, getattr(plan, name.upper() + "_SQL"))


def _arrays(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "labelled_points.parquet")).orderBy("point_id").collect()
    ids = np.array([r.point_id for r in rows])
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    t = np.array([r.target for r in rows])
    return ids, X, y, t


def _brute(Xq, Xt, ids_t, k, p):
    out = []
    for q in Xq:
        d = (np.abs(Xt - q) ** p).sum(1) ** (1.0 / p) if p != 2 else np.sqrt(((Xt - q) ** 2).sum(1))
        order = np.lexsort((ids_t, d))[:k]
        out.append([(ids_t[i], d[i]) for i in order])
    return out


def test_knn_approx_recall(spark, sf001):
    exact = {(r.query_id, r.neighbour_id) for r in plan.knn_neighbours(spark, sf001).collect()}
    approx = plan.knn_neighbours_approx(spark, sf001).collect()
    hits = sum((r.query_id, r.neighbour_id) in exact for r in approx)
    assert hits / len(exact) >= 0.95
    assert len({(r.query_id, r.rank) for r in approx}) == len(approx)


def test_knn_classify_and_regress_against_numpy(spark, sf001):
    ids, X, y, t = _arrays(spark, sf001)
    pred = {r.point_id: r.prediction for r in plan.knn_classify(spark, sf001).collect()}
    split = {r.point_id: r.split for r in plan.random_split(spark, sf001).collect()}
    mask = np.array([split[i] == "test" for i in ids])
    for qid, nbrs in zip(ids[mask], _brute(X[mask], X[~mask], ids[~mask], 5, 2)):
        labels = [y[np.searchsorted(ids, n)] for n, _ in nbrs]
        counts = np.bincount(labels, minlength=10)
        assert pred[qid] == int(np.argmax(counts))
    acc = plan.classification_accuracy(spark, sf001).first()
    assert acc.accuracy >= 0.9 and math.isclose(acc.error, 1 - acc.accuracy)
    reg = {r.point_id: r.prediction for r in plan.knn_regress(spark, sf001).collect()}
    split = {r.point_id: r.split for r in plan.random_split(spark, sf001, 0.1, 13).collect()}
    mask = np.array([split[i] == "test" for i in ids])
    for qid, nbrs in zip(ids[mask], _brute(X[mask], X[~mask], ids[~mask], 5, 2)):
        assert math.isclose(reg[qid], np.mean([t[np.searchsorted(ids, n)] for n, _ in nbrs]))


def test_confusion_and_r2(spark, sf001):
    cm = plan.confusion_matrix(spark, sf001)
    acc = plan.classification_accuracy(spark, sf001).first()
    assert cm.agg(F.sum("n")).first()[0] == acc.rows
    labels = cm.select("true_label").distinct().count()
    assert cm.count() == labels * labels
    r2 = plan.r2_score(spark, sf001).first()
    assert r2.rows > 0 and r2.r2 is not None


def test_repeated_holdout(spark, sf001):
    rows = plan.repeated_holdout_knn(spark, sf001).collect()
    assert sorted(r.seed for r in rows) == list(range(10))
    assert math.isclose(rows[0].mean_pct, sum(r.accuracy_pct for r in rows) / 10)


def test_grid_search(spark, sf001):
    rows = plan.grid_search_knn(spark, sf001).collect()
    assert len(rows) == 18 and sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.cv_accuracy == max(r.cv_accuracy for r in rows) and best.test_accuracy > 0.8


def test_decision_grid(spark, sf001):
    df = plan.decision_grid(spark, sf001, steps=20)
    assert df.count() == 400 and df.where(F.col("prediction").isNull()).count() == 0


def test_known_stats(spark):
    vecs = [(1, [1.0, 0.0, 0.0, -2.0]), (2, [4.0, 5.0, 0.0, 3.0]), (3, [6.0, 7.0, 0.0, 8.0]), (4, [9.0, 0.0, 0.0, 1.0])]
    df = spark.createDataFrame(vecs, "point_id long, features array<double>")
    summ = {r.dim: r for r in stats.vector_summary(df).collect()}
    assert [summ[i].mean for i in range(4)] == [5.0, 3.0, 0.0, 2.5]
    assert [summ[i].nonzeros for i in range(4)] == [4, 2, 0, 4]
    pear = {(r.i, r.j): r.r for r in stats.correlation_matrix(df).collect()}
    assert math.isclose(pear[(0, 1)], 0.055641, abs_tol=1e-6) and pear[(0, 2)] is None
    assert math.isclose(pear[(1, 3)], 0.913596, abs_tol=1e-6)
    sp = {(r.i, r.j): r.rho for r in stats.spearman_matrix(df, "point_id").collect()}
    assert math.isclose(sp[(0, 1)], 0.105409, abs_tol=1e-6) and math.isclose(sp[(1, 3)], 0.948683, abs_tol=1e-6)


def test_mann_whitney_known_answer(spark):
    # Error rates of a decision tree and a logistic regression over the same 19 splits.
    tree = [0.0540541, 0.0384615, 0.0333333, 0.12, 0.0512821, 0.0689655, 0.0740741, 0.0344828, 0.0277778, 0.0588235,
            0.107143, 0.0588235, 0.0333333, 0.0740741, 0.103448, 0.0740741, 0.0714286, 0.0588235, 0.037037]
    logit = [0.309524, 0.377778, 0.362069, 0.333333, 0.0612245, 0.125, 0.0666667, 0.208333, 0.142857, 0.333333,
             0.326531, 0.4, 0.27907, 0.307692, 0.265306, 0.319149, 0.214286, 0.403846, 0.2]
    df = spark.createDataFrame([(0, v) for v in tree] + [(1, v) for v in logit], "label int, target double")
    r = stats.mann_whitney(df, "label", "target", 0, 1).first()
    assert (r.n_a, r.n_b) == (19, 19) and {r.u_a, r.u_b} == {16, 345}
    assert math.isclose(abs(r.z), 4.79056, abs_tol=1e-5)


def test_mann_whitney_against_numpy(spark, sf001):
    ids, X, y, t = _arrays(spark, sf001)
    r = plan.mann_whitney_test(spark, sf001).first()
    a, b = t[y == 0], t[y == 1]
    pooled = np.concatenate([a, b])
    order = pooled.argsort(kind="mergesort")
    ranks = np.empty(len(pooled))
    ranks[order] = np.arange(1, len(pooled) + 1)
    for v in np.unique(pooled):
        ranks[pooled == v] = ranks[pooled == v].mean()
    u_a = ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    assert math.isclose(r.u_a, u_a) and math.isclose(r.u_b, len(a) * len(b) - u_a)
    _, counts = np.unique(pooled, return_counts=True)
    n = len(pooled)
    s2 = len(a) * len(b) / 12 * ((n + 1) - (counts ** 3 - counts).sum() / (n * (n - 1)))
    z = (abs(u_a - len(a) * len(b) / 2) - 0.5) / math.sqrt(s2)
    assert math.isclose(r.z, z) and math.isclose(r.p_value, math.erfc(z / math.sqrt(2)), rel_tol=1e-9)


def test_standardize_and_pca(spark, sf001):
    ids, X, y, t = _arrays(spark, sf001)
    sc = {r.point_id: r.scaled for r in plan.standardize_features(spark, sf001).collect()}
    std = X.std(0)
    want = np.where(std == 0, 0.0, (X - X.mean(0)) / np.where(std == 0, 1, std))
    assert np.allclose(np.array([sc[i] for i in ids]), want)
    pca = {r.point_id: r for r in plan.pca_projection(spark, sf001).collect()}
    Xc = X - X.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(Xc.T))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    assert np.allclose(np.array([pca[i].projection for i in ids]), Xc @ top, atol=1e-8)
    assert np.allclose(pca[ids[0]].explained, np.sort(vals)[::-1][:2] / vals.sum())


def test_knn_join_finds_every_neighbour_over_many_partitions(spark, sf001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = plan.knn_neighbours(spark, sf001).groupBy("query_id").count().collect()
        tests = plan.random_split(spark, sf001).where("split = 'test'").count()
        assert len(rows) == tests and {r["count"] for r in rows} == {5}
        assert plan.decision_grid(spark, sf001, 20).count() == 400
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
