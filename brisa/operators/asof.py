"""As-of lookup: for each event, the latest setting of its key at or before it.

Events and settings are ordered by (ts, seq). A plain window over each key
would send a key's whole history to one task; instead time is cut into
buckets. Within a (key, bucket) the latest earlier setting comes from a
running window; across buckets it comes from a small table holding the last
setting of each (key, bucket), itself carried forward per key. A hot key is
thus spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_setting_as_of(events: DataFrame, settings: DataFrame, key: str, value: str,
                         default=None, bucket_seconds: int = 3600) -> DataFrame:
    """``events`` with ``value`` = the setting of the same key with the greatest (ts, seq) <= the event's.

    Both inputs carry ``key``, ``ts`` and ``seq``; ``settings`` also carries
    ``value``. Events before any setting get ``default``.
    """
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000))
    ev = events.withColumn("_bucket", bucket).withColumn("_event", F.lit(True))
    st = (settings.select(key, "ts", "seq", value).withColumn("_bucket", bucket)
          .withColumn("_event", F.lit(False)))
    both = ev.unionByName(st, allowMissingColumns=True)
    # Settings sort before events with an equal (ts, seq), so "<=" holds.
    within = Window.partitionBy(key, "_bucket").orderBy("ts", "seq", "_event").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = both.withColumn("_in_bucket", F.last(value, ignorenulls=True).over(within))

    last_per_bucket = st.groupBy(key, "_bucket").agg(
        F.max_by(F.col(value), F.struct("ts", "seq")).alias("_last"))
    event_buckets = ev.select(key, "_bucket").distinct()
    keyed = event_buckets.join(last_per_bucket, [key, "_bucket"], "full")
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.select(key, "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    result = (running.where("_event").join(carried, [key, "_bucket"], "left")
              .withColumn(value, F.coalesce(F.col("_in_bucket"), F.col("_carry"), F.lit(default))))
    return result.drop("_bucket", "_event", "_in_bucket", "_carry")
