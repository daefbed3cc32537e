"""Source targets and the words that each source gives to the mix."""

import random

import pytest
from pyspark.sql import functions as F

from brisa.llm.mixing import mix_plan, mixed, targets


def test_targets_share_the_excess():
    assert targets([100, 100], [1, 1]).tolist() == [100, 100]
    assert targets([10, 100, 100], [5, 2, 1]).tolist() == pytest.approx([30, 120, 60])
    assert targets([0, 50], [5, 1]).tolist() == [0, 50]
    assert targets([0, 0], [5, 1]).tolist() == [0, 0]


def made_documents(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", "d", None, "é"]), "w " * rng.randrange(60), i) for i in range(1200)]
    rows += [(5000, "a", None, 0), (5001, "only empty", "", 0), (5002, "tiny", "one", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int")


def test_sources_meet_their_targets(spark):
    docs = made_documents(spark)
    plan = mix_plan(docs).cache()
    assert plan.count() == 1203
    assert plan.where("taken > 3 * size or size > 0 and taken % size <> 0").count() == 0
    near = plan.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
        F.first("source_size").alias("source_size"))
    for row in near.collect():
        assert row["size"] == row.source_size
        assert abs(row.taken - row.target) <= 30
    assert [tuple(r) for r in plan.orderBy("doc_id").collect()] == [tuple(r) for r in mix_plan(docs).orderBy("doc_id").collect()]


def test_schedules_move_sources_in_time(spark):
    docs = made_documents(spark).where("source in ('a', 'b')")
    times = mix_plan(docs, [(3.0, 1.0), (0.0, 2.0)]).join(docs.select("doc_id", "source"), "doc_id").select(
        "source", "size", F.explode("times").alias("time"))
    early = {r.source: r.part for r in times.groupBy("source").agg(
        (F.sum(F.when(F.col("time") < 0.5, F.col("size")).otherwise(0)) / F.sum("size")).alias("part")).collect()}
    assert early["a"] == pytest.approx(0.75, abs=0.03)
    assert early["b"] == pytest.approx(0, abs=0.03)


def test_mixed_rows_keep_all_columns(spark):
    docs = made_documents(spark)
    out = mixed(docs)
    assert out.columns == docs.columns
    assert out.count() == mix_plan(docs).agg(F.sum(F.size("times"))).first()[0]
    assert mixed(docs.where(F.lit(False))).count() == 0


def test_rows_keep_columns_with_clashing_names(spark):
    docs = made_documents(spark).limit(200).selectExpr("doc_id", "source", "text", "doc_id + 1 as _id", "2 as _time", "3 as times")
    found = mixed(docs)
    assert found.columns == docs.columns
    assert found.where("_id = doc_id + 1 and _time = 2 and times = 3").count() == found.count() > 0
