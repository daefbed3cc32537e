"""Mixing of sources to target weights that vary over the course of training.

Each source has a schedule of weights. The integral of a schedule sets the
source's share, and its running integral says how many of the source's words are
due by any time; inverting it gives every document the time at which it is due,
and sorting by time gives the order of training.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.tables import bounded, documents, free_name, kept
from brisa.operators.relational import prefix_sum

MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
# Weight of a source in each phase of training; phases are equally long. Sources take the schedules in turn.
SCHEDULES = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> np.ndarray:
    """Split the sum of all sizes by weight, none above ``most`` times its size; the excess is shared again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, open_ = np.zeros(len(sizes)), sizes > 0
    total = sizes.sum()
    while open_.any():
        share = (total - out[~open_].sum()) * weights / weights[open_].sum()
        full = open_ & (share > most * sizes)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = most * sizes[full]
        open_ &= ~full
    return out


def _due(schedule: str, taken: Column) -> Column:
    """Time from 0 to 1 at which a part ``taken`` (0 to 1) of a source's words is due."""
    phases = F.size(schedule)
    whole = F.aggregate(schedule, F.lit(0.0), lambda a, x: a + x)
    # Walk the phases: whole ones while their words are due, then a part of the next one.
    walked = F.aggregate(
        schedule, F.struct((taken * whole).alias("left"), F.lit(0.0).alias("time")),
        lambda a, x: F.struct(F.greatest(a["left"] - x, F.lit(0.0)).alias("left"),
                              (a["time"] + F.when(x > 0, F.least(a["left"] / x, F.lit(1.0))).otherwise(
                                  F.when(a["left"] > 0, 1.0).otherwise(0.0))).alias("time")))
    return walked["time"] / phases


def mix_plan(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, seed: int = 0) -> DataFrame:
    """How often and when each document is used so that sources meet their targets.

    ``docs`` has doc_id (unique), source and text. A document's size is its number
    of words. Sources in ascending order, null last, take the schedules in turn;
    a source's weight is the mean of its schedule. Targets add up to all words and
    none exceeds three times its source's size. Documents are used in a
    pseudo-random order set by ``seed``, again from the start when a source runs
    out, until its words are nearest to its target.

    Returns doc_id, size, source_size, target, taken (words used, repeats counted)
    and times, the training times (0 to 1) of its uses. Documents without words
    are never used; an empty table gives no rows.

    Sources are totalled in Spark; one row per source comes to the driver.
    """
    spark = docs.sparkSession
    sized = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")),
                 "document_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    plans = [[float(w) for w in schedules[i % len(schedules)]] for i in range(len(sources))]
    goal = targets([r.size for r in sources], [np.mean(p) for p in plans])
    before = np.cumsum([0, *(r.size for r in sources)])
    facts = spark.createDataFrame(
        [(r.source, r.size, float(t), int(b), p) for r, t, b, p in zip(sources, goal, before, plans)],
        "name string, source_size long, target double, before long, schedule array<double>")

    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    placed = prefix_sum(sized, order, "size", "upto").join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name")))
    start = F.col("upto") - F.col("size") - F.col("before")
    # A use counts when at least half of it lies before the target.
    starts = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: start + k * F.col("source_size"))
    used = F.filter(starts, lambda s: (F.col("size") > 0) & (s + F.col("size") / 2 <= F.col("target")))
    return (placed.withColumn("used", used)
            .select("doc_id", "size", "source_size", "target", (F.size("used") * F.col("size")).cast("long").alias("taken"),
                    F.transform("used", lambda s: _due("schedule", F.least(s / F.col("target"), F.lit(1.0)))).alias("times")))


def mixed(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as :func:`mix_plan` uses it."""
    of, time = free_name(docs, "_id"), free_name(docs, "_time")
    times = kept(mix_plan(docs, schedules, seed).select(F.col("doc_id").alias(of), F.explode("times").alias(time)), "mix_times")
    return docs.join(bounded(times), F.col("doc_id") == F.col(of)).orderBy(time, "doc_id").select(docs.columns)


def mixed_documents(spark, base_dir: str) -> DataFrame:
    """The mix of all documents with mean source weights 5, 2 and 1 in turn."""
    return mix_plan(documents(spark, base_dir))
