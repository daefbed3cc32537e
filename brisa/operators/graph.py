"""Scores that flow along the links of a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 4           # flows that one job computes before they are stored


def influence(users: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Share of importance of every user, the scores of all users adding up to 1.

    ``users`` has user (unique), ``links`` source, target and weight, one row per
    pair. Each user passes ``damping`` of its score on in proportion to the weights;
    users without links pass it to all alike, and so does what is held back.

    What is given to all alike only scales the scores. So each user starts with 1,
    the flows of one step after the other are added up, and the sums are scaled at
    the end. Flows shrink from step to step; the last ones are below ``tolerance``.
    """
    sums = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(sums, "source").select("source", "target", (damping * F.col("weight") / F.col("total")).alias("share"))
    shares = shares.checkpoint()
    flow = users.select("user", F.lit(1.0).alias("flow"))
    parts = [flow]
    while True:
        steps = []
        for _ in range(STEPS):
            flow = (shares.join(flow.withColumnRenamed("user", "source"), "source")
                    .groupBy(F.col("target").alias("user")).agg(F.sum(F.col("flow") * F.col("share")).alias("flow")))
            flow = flow.checkpoint(eager=False)
            steps.append(flow)
        largest = flow.agg(F.max("flow")).first()[0]
        parts += steps
        if largest is None or largest <= tolerance:
            break
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    scores = scores.groupBy("user").agg(F.sum("flow").alias("score")).checkpoint()
    return scores.withColumn("score", F.col("score") / scores.select(F.sum("score")).scalar())
