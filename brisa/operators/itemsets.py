"""Sets of values that often occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(rows: DataFrame, basket: str, item: str, per: int = 10_000) -> DataFrame:
    """All sets of two or more items that share at least 2 baskets and one of every ``per`` baskets.

    Returns items (ascending), baskets (number holding all of them), share of all
    baskets, and lift: how many times more often they meet than if they were
    independent. Null baskets and items don't count; repeated rows change nothing.
    """
    rows = rows.where(F.col(basket).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()
    total = rows.select("basket").distinct().count()
    held = rows.where("item is not null")
    baskets = held.groupBy("basket").agg(F.collect_list("item").alias("items")).where("size(items) > 1").persist()
    try:
        several = baskets.count()
        least = max(2, -(-total // per))
        # The support is given as a share; half a basket less keeps rounding from raising the bound.
        found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(several, 1))).fit(baskets).freqItemsets
        found = found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
            F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).checkpoint()
    finally:
        baskets.unpersist()
    single = held.groupBy("item").agg((F.count(F.lit(1)) / F.lit(float(total))).alias("single"))
    expected = (found.select("items", F.explode("items").alias("item")).join(single, "item")
                .groupBy("items").agg(F.product("single").alias("expected")))
    share = F.col("baskets") / F.lit(float(total))
    return found.join(expected, "items").select("items", "baskets", share.alias("share"), (share / F.col("expected")).alias("lift"))
