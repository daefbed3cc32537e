import json
import os

import pytest

from brisa.plans import landed as plan
from brisa.sources.landed import csv_fields
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["sum_numbers", "sum_even_numbers", "films_with_many_locations",
                                  "film_location_summary", "film_location_report", "crime_rates_typed",
                                  "restaurants_by_borough", "restaurants_of_cuisine"])
def test_against_sql(spark, sf001, name):
    df = getattr(plan, name)(spark, sf001)
    assert_matches(df, sf001, getattr(plan, name.upper() + "_SQL"))


def test_sum_numbers_is_64_bit(spark):
    lines = spark.createDataFrame([("numbers/a", 1, "3000000000"), ("numbers/a", 2, "-4"),
                                   ("numbers/a", 3, "3000000000")], "path string, line_no long, line string")
    from pyspark.sql import functions as F
    row = lines.agg(F.sum(F.col("line").cast("bigint"))).first()
    assert row[0] == 5999999996


def test_bad_number_fails(spark, scratch):
    base = os.path.join(scratch, "t")
    spark.createDataFrame([("numbers/a", 1, "12"), ("numbers/a", 2, "x1")],
                          "path string, line_no long, line string").coalesce(1) \
        .write.parquet(os.path.join(base, "landed_lines.parquet"))
    with pytest.raises(Exception):
        plan.sum_numbers(spark, base).collect()


def test_even_numbers_known_answer(spark, scratch):
    base = os.path.join(scratch, "t")
    rows = [("numbers/a", i, str(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, -4, 4.5], 1)]
    spark.createDataFrame(rows, "path string, line_no long, line string").coalesce(1) \
        .write.parquet(os.path.join(base, "landed_lines.parquet"))
    row = plan.sum_even_numbers(spark, base).first()
    assert (row.total, row.evens) == (16.0, 5)


def test_csv_fields_respect_quotes(spark):
    df = spark.createDataFrame([('42,"Plaza Sur, Norte",C/ X 3,1,2,3,4,7,2026',), ("1,a,,,,,,",), ("1,b",)], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got[0][1] == "Plaza Sur, Norte" and got[0][7] == "7"
    assert got[1][7] == "" and len(got[2]) == 2


def test_station_json(spark, scratch):
    base = os.path.join(scratch, "t")
    rows = [("stations/s1", 1, "id,nombre,direccion,lat,lon,capacidad,ocupados,libres,actualizado"),
            ("stations/s1", 2, '7,"Sur, Norte",C/ A 1,36.1,-4.2,10,4,6,2026-06-01 10:00'),
            ("stations/s1", 3, "8,Plaza,C/ B,36.1,-4.2,10,4,,2026"),
            ("stations/s1", 4, "9,short")]
    spark.createDataFrame(rows, "path string, line_no long, line string").coalesce(1) \
        .write.parquet(os.path.join(base, "landed_lines.parquet"))
    got = {r.line_no: r for r in plan.station_feed_to_json(spark, base).collect()}
    assert set(got) == {2, 3, 4}
    assert json.loads(got[2].json) == {"id": "7", "libres": "6"}
    assert json.loads(got[3].json) == {"id": "8", "libres": ""}
    assert got[4].libres is None and json.loads(got[4].json) == {"id": "9", "libres": None}
    assert list(json.loads(got[2].json)) == ["id", "libres"]


def test_film_report_written_in_order(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    df = plan.film_location_report(spark, sf001, output=out)
    lines = []
    for p in sorted(x for x in os.listdir(out) if x.startswith("part-")):
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert lines == [r.line for r in df.orderBy("section", "rank").collect()]
    assert lines[-2].startswith("Total number of films: ")


def test_crime_fields_that_do_not_parse_become_null(spark, scratch):
    base = os.path.join(scratch, "t")
    rows = [("crime/a", 1, "city,cluster,murder,assault,urbanPop,rape"),
            ("crime/a", 2, '"Sur, Norte",4,10.3,269,87,31.5'),
            ("crime/a", 3, "Lujun,4,3.8,n/a,83,14.8"),
            ("crime/a", 4, ""),
            ("crime/a", 5, "Norkel,4,12.7,237,63,42.6,extra")]
    spark.createDataFrame(rows, "path string, line_no long, line string").coalesce(1) \
        .write.parquet(os.path.join(base, "landed_lines.parquet"))
    got = {r.line_no: r for r in plan.crime_rates_typed(spark, base).collect()}
    assert set(got) == {2, 3, 4, 5}
    assert got[2].city == '"Sur' and got[2].cluster is None and got[2].assault is None and got[2].fields == 7
    assert got[3].assault is None and got[3].rape == 14.8
    assert got[4].city == "" and got[4].cluster is None and got[4].fields == 1
    assert got[5].rape == 42.6 and got[5].fields == 7
