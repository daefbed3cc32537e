import datetime
import os

import pytest
from pyspark.sql import functions as F

from brisa.plans import incidents as plan
from tests.oracle import assert_matches

WITH_SQL = ["incidents_per_category", "incident_date_range", "incident_crosstab", "incident_crosstab_margins",
            "heavy_crosstab", "district_heavy_crosstab", "incident_category_timeseries", "drug_pattern_families",
            "drug_family_timeseries", "drug_family_panel", "drug_family_totals", "drug_family_correlation",
            "district_family_correlation", "drug_family_shares", "drug_period_ratio", "drug_period_points",
            "drug_description_members", "incident_minmax_scaled", "incident_zscores",
            "incident_profile_distances", "incident_regex_filter", "incidents_first_last"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(plan, name)(spark, sf001), sf001, getattr(plan, name.upper() + "_SQL"))


def test_incident_months(spark, sf001, scratch):
    df = plan.incident_months(spark, sf001, output=os.path.join(scratch, "months"))
    assert_matches(df, sf001, plan.INCIDENT_MONTHS_SQL)


def test_month_label_has_no_leading_zero(spark, sf001, scratch):
    df = plan.incident_months(spark, sf001, output=os.path.join(scratch, "months"))
    row = df.where(F.month("month_start") < 10).first()
    assert row.month_label == f"{row.month_start.year}-{row.month_start.month}"


def test_points_geojson_round_trip(spark, sf001):
    import json
    df = plan.incident_points_geojson(spark, sf001)
    src = {r.pd_id: r for r in spark.read.parquet(os.path.join(sf001, "incidents.parquet")).collect()}
    for row in df.limit(500).collect():
        geo, fields = json.loads(row.geometry), json.loads(row.json)
        orig = src[row.pd_id]
        assert geo == {"type": "Point", "coordinates": [orig.x, orig.y]}
        assert "pd_district" in fields and fields["pd_district"] == orig.pd_district
        assert fields["x"] == orig.x and fields["date"] == orig.date


def test_tail_is_last_rows(spark, sf001):
    tail = plan.incidents_first_last(spark, sf001, n=5, tail=True).orderBy("position").collect()
    assert [r.position for r in tail] == [1, 2, 3, 4, 5]
    days = [datetime.datetime.strptime(r.date[:10], "%m/%d/%Y") for r in tail]
    assert days == sorted(days)


def test_odd_tables(spark, odd_dir):
    assert plan.incident_crosstab(spark, odd_dir).where("n < 0").count() == 0
    assert plan.drug_family_timeseries(spark, odd_dir).count() >= 0


def test_district_cut_at_other_percentiles(spark, sf001):
    for pct in (0, 75):
        sql = plan.DISTRICT_HEAVY_CROSSTAB_SQL.replace("98 *", f"{pct} *")
        assert_matches(plan.district_heavy_crosstab(spark, sf001, pct), sf001, sql)


def test_heatmap_clusters_merge_everything(spark, sf001):
    rows = plan.drug_heatmap_clusters(spark, sf001).collect()
    for axis, items in (("family", set(plan.family_names())),
                        ("district", {r[0] for r in spark.read.parquet(os.path.join(sf001, "incidents.parquet"))
                                      .select("pd_district").dropna().distinct().collect()})):
        merges = sorted((r for r in rows if r.axis == axis), key=lambda r: r.step)
        assert [r.step for r in merges] == list(range(1, len(items)))
        assert merges[-1].members == sorted(items)


def test_heavy_cells_when_a_join_turns_into_a_broadcast(spark, sf001):
    want = {tuple(r) for r in plan.heavy_crosstab(spark, sf001, 50).collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    try:
        assert {tuple(r) for r in plan.heavy_crosstab(spark, sf001, 50).collect()} == want
        assert plan.incident_profile_distances(spark, sf001).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
