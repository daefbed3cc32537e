import datetime
import json
import os

import pytest
from brisa.operators.asof import latest_setting_as_of


def test_as_of_brute_force_small_buckets(spark):
    import datetime
    t0 = datetime.datetime(2026, 6, 1)
    ev = [(i, "s1" if i % 3 else "s2", t0 + datetime.timedelta(minutes=7 * i)) for i in range(60)]
    st = [("s1", t0 + datetime.timedelta(minutes=50 * j + 3), 1000 + j, j) for j in range(6)]
    st.append(("s1", t0 + datetime.timedelta(minutes=7 * 10), 5, 99))  # same ts as event 10, smaller seq
    events = spark.createDataFrame(ev, "seq long, site string, ts timestamp")
    settings = spark.createDataFrame(st, "site string, ts timestamp, seq long, period int")
    got = {r.seq: r.period for r in latest_setting_as_of(events, settings, "site", "period", default=1,
                                                          bucket_seconds=600).collect()}
    for seq, site, ts in ev:
        cands = [(t, s, p) for (k, t, s, p) in st if k == site and (t, s) <= (ts, seq)]
        assert got[seq] == (max(cands)[2] if cands else 1), seq
