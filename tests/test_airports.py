import os

from pyspark.sql import functions as F

from brisa.plans import airports as plan
from tests.oracle import assert_matches


def test_large_airports_by_country(spark, sf001):
    df = plan.large_airports_by_country(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "bigint", "int"]
    assert_matches(df, sf001, plan.LARGE_AIRPORTS_BY_COUNTRY_SQL)


def test_large_airports_by_code(spark, sf001):
    df = plan.large_airports_by_code(spark, sf001)
    assert_matches(df, sf001, plan.LARGE_AIRPORTS_BY_CODE_SQL)
    for row in df.collect():
        assert '"' not in row.name
        assert len(row.label) >= 14 and row.label.strip() == row.name.strip() or row.label.endswith(row.name)


def test_airports_per_country(spark, sf001):
    df = plan.airports_per_country(spark, sf001)
    assert_matches(df, sf001, plan.AIRPORTS_PER_COUNTRY_SQL)
    total = df.agg(F.sum("airports")).first()[0]
    assert total == spark.read.parquet(os.path.join(sf001, "airports.parquet")).count()


def test_airport_name_search(spark, sf001):
    assert_matches(plan.airport_name_search(spark, sf001), sf001, plan.AIRPORT_NAME_SEARCH_SQL)


def test_airports_sql_select(spark, sf001):
    assert_matches(plan.airports_sql_select(spark, sf001), sf001, plan.AIRPORTS_SQL_SELECT_SQL)


def test_country_airport_types_writes_report(spark, sf001, scratch):
    out = os.path.join(scratch, "types")
    df = plan.country_airport_types(spark, sf001, output=out)
    assert_matches(df, sf001, plan.COUNTRY_AIRPORT_TYPES_SQL)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert lines == [r.line for r in df.orderBy("rank").collect()]


def test_country_without_airports_gives_empty_report(spark, sf001, scratch):
    out = os.path.join(scratch, "none")
    df = plan.country_airport_types(spark, sf001, country="no such", output=out)
    assert df.count() == 0
