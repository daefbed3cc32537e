"""The order of training survives being stored between the stages."""

import random

from corpus_pipeline import pack_sequences


def test_sequences_follow_the_stored_order(spark, scratch):
    rng = random.Random(6)
    # The first files are the smallest, which a scan takes last.
    sizes = [20 + 60 * part for part in range(8)]
    rows = [(part, n, " ".join(f"w{rng.randrange(10_000)}" for _ in range(150))) for part in range(8) for n in range(sizes[part])]
    rows = [(i, part, text) for i, (part, _, text) in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, part int, text string")
    df.repartitionByRange(8, "part").sortWithinPartitions("doc_id").drop("part").write.parquet(f"{scratch}/docs")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = pack_sequences(spark, spark.read.parquet(f"{scratch}/docs"), "").select("doc_id", "sequence_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    place = {s: i for i, s in enumerate(sorted({r.sequence_id for r in found}))}
    assert {r.doc_id for r in found} == set(range(len(rows)))
    away = [abs(place[r.sequence_id] / len(place) - r.doc_id / len(rows)) for r in found]
    assert sum(away) / len(away) < 0.1
