import datetime
import json
import os

from brisa.plans import readings as plan


def test_json_round_trip(spark, sf001):
    rows = plan.readings_as_json(spark, sf001).collect()
    src = spark.read.parquet(os.path.join(sf001, "readings.parquet")).collect()
    assert len(rows) == len(src)
    saw_null = False
    for r in rows:
        doc = json.loads(r.json)
        assert set(doc) == {"sensor", "value", "ts"} and doc["sensor"] == r.sensor
        saw_null |= doc["value"] is None
        ts = datetime.datetime.fromisoformat(doc["ts"])
        assert ts.utcoffset() == datetime.timedelta(0)
        assert ts.replace(tzinfo=None) == r.ts
    assert saw_null
