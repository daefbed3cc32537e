import pandas as pd
from pyspark.sql import functions as F

from brisa.operators.relational import global_rank, prefix_sum, rank_within, top_k
from brisa.operators.selection import assign_folds, stratified_split


def _frame(spark, n=5000):
    rows = [(i, i % 7, (i * 37) % 101) for i in range(n)]
    return spark.createDataFrame(rows, "id long, grp int, v int").repartition(13)


def test_global_rank_is_dense_and_ordered(spark):
    df = _frame(spark)
    got = global_rank(df, [F.col("v").desc(), F.col("id")]).toPandas()
    want = pd.DataFrame([(i, i % 7, (i * 37) % 101) for i in range(5000)], columns=["id", "grp", "v"])
    want = want.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    want["rank"] = range(1, len(want) + 1)
    merged = got.merge(want, on=["id", "grp", "v"], suffixes=("", "_want"))
    assert len(merged) == 5000 and (merged["rank"] == merged["rank_want"]).all()


def test_prefix_sum_matches_cumsum(spark):
    df = _frame(spark)
    got = prefix_sum(df, ["v", "id"], "v", "run").toPandas().sort_values(["v", "id"])
    assert (got["run"].to_numpy() == got["v"].cumsum().to_numpy()).all()


def test_rank_within_groups(spark):
    df = _frame(spark)
    got = rank_within(df, "grp", [F.col("v"), F.col("id")]).toPandas()
    got = got.sort_values(["grp", "v", "id"])
    want = got.groupby("grp").cumcount() + 1
    assert (got["rank"].to_numpy() == want.to_numpy()).all()


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 9), (4, 1)], "id int, n int")
    got = [(r.id, r.rank) for r in top_k(df, [F.col("n").desc(), F.col("id")], 3).collect()]
    assert sorted(got, key=lambda t: t[1]) == [(3, 1), (1, 2), (2, 3)]


def _many_ranges(spark, rows=1_500_000):
    """Rows whose sort needs many ranges, with a column that the order doesn't use."""
    return spark.range(0, rows, 1, 12).select(
        F.col("id"), F.xxhash64("id").alias("h"), (F.col("id") % 3).alias("label"), F.repeat(F.lit("x"), 20).alias("other"))


def test_numbers_are_right_over_many_ranges(spark, scratch):
    df = _many_ranges(spark)
    global_rank(df, ["id"]).write.parquet(f"{scratch}/ranked")
    ranked = spark.read.parquet(f"{scratch}/ranked")
    assert ranked.agg(F.count("*"), F.count_if(F.col("rank") != F.col("id") + 1)).first() == (1_500_000, 0)
    prefix_sum(df, ["id"], "id", "upto").write.parquet(f"{scratch}/summed")
    summed = spark.read.parquet(f"{scratch}/summed")
    right = (F.col("id") * (F.col("id") + 1) / 2).cast("long")
    assert summed.agg(F.count("*"), F.count_if(F.col("upto") != right)).first() == (1_500_000, 0)


def test_splits_and_folds_keep_all_rows_over_many_ranges(spark, scratch):
    df = _many_ranges(spark, 600_000)
    stratified_split(df, "id", "label", 0.25, 7).write.parquet(f"{scratch}/split")
    split = spark.read.parquet(f"{scratch}/split")
    assert {tuple(r) for r in split.groupBy("label", "split").count().collect()} == {
        (label, part, n) for label in range(3) for part, n in (("test", 50_000), ("train", 150_000))}
    for label in (None, "label"):
        assign_folds(df, "id", 5, 7, label).write.parquet(f"{scratch}/folds-{label}")
        folds = spark.read.parquet(f"{scratch}/folds-{label}")
        keys = ["label", "fold"] if label else ["fold"]
        assert {r["count"] for r in folds.groupBy(*keys).count().collect()} == {600_000 // 5 // (3 if label else 1)}
        assert folds.select("id").distinct().count() == 600_000


def test_groups_and_values_may_be_null(spark):
    df = spark.createDataFrame([(1, None, 5), (2, None, None), (3, "a", 7)], "id long, g string, v int")
    assert {(r.id, r.rank) for r in rank_within(df, "g", ["id"]).collect()} == {(1, 1), (2, 2), (3, 1)}
    assert {(r.id, r.prefix) for r in prefix_sum(df, ["id"], "v").collect()} == {(1, 5), (2, 5), (3, 12)}
