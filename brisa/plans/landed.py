"""Jobs over the landed text files: number sums, film locations, crime rates,
bike-station snapshots and restaurant JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.topics import parse_object
from brisa.operators.relational import count_by, global_rank
from brisa.session import job_dir
from brisa.sinks import write_lines
from brisa.sources.landed import csv_fields, data_lines, folder, split_literal
from brisa.sources.tables import read_table


def _lines(spark, base_dir, name):
    return folder(read_table(spark, base_dir, "landed_lines"), name)


SUM_NUMBERS_SQL = """
SELECT CAST(SUM(CAST(line AS BIGINT)) AS BIGINT) AS total, COUNT(*) AS lines
FROM landed_lines WHERE starts_with(path, 'numbers/')
"""


def sum_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the integer lines of the number files, in 64 bits.

    The cast is strict (ANSI): a line that is not an integer fails the job.
    """
    lines = _lines(spark, base_dir, "numbers")
    return lines.agg(F.sum(F.col("line").cast("bigint")).alias("total"),
                     F.count(F.lit(1)).alias("lines"))


SUM_EVEN_NUMBERS_SQL = """
SELECT COALESCE(SUM(v), 0.0) AS total, COUNT(*) AS evens
FROM (SELECT CAST(line AS DOUBLE) AS v FROM landed_lines WHERE starts_with(path, 'numbers/'))
WHERE v % 2 = 0
"""


def sum_even_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count of the even values of the number files, read as doubles."""
    values = _lines(spark, base_dir, "numbers").select(F.col("line").cast("double").alias("v"))
    evens = values.where(F.col("v") % 2 == 0)
    return evens.agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("total"),
                     F.count(F.lit(1)).alias("evens"))


def _film_fields(spark, base_dir):
    lines = _lines(spark, base_dir, "films")
    fields = split_literal("line", ";")
    return lines.select(F.get(fields, 0).alias("title"), F.get(fields, 2).alias("location"),
                        (F.size(fields) > 3).alias("valid"))


FILMS_WITH_MANY_LOCATIONS_SQL = """
SELECT title, COUNT(DISTINCT location) AS locations
FROM (SELECT string_split(line, ';')[1] AS title, string_split(line, ';')[3] AS location
      FROM landed_lines WHERE starts_with(path, 'films/') AND len(string_split(line, ';')) > 3)
GROUP BY title HAVING COUNT(DISTINCT location) >= 20
"""


def films_with_many_locations(spark: SparkSession, base_dir: str, min_locations: int = 20) -> DataFrame:
    """Films with at least ``min_locations`` distinct locations over valid lines."""
    films = _film_fields(spark, base_dir).where("valid")
    pairs = films.select("title", "location").distinct()
    counts = pairs.groupBy("title").agg(F.count(F.lit(1)).alias("locations"))
    return counts.where(F.col("locations") >= min_locations)


FILM_LOCATION_SUMMARY_SQL = """
SELECT films, pairs, pairs / films AS mean_locations FROM (
  SELECT (SELECT COUNT(DISTINCT string_split(line, ';')[1]) FROM landed_lines
          WHERE starts_with(path, 'films/')) AS films,
         (SELECT COUNT(*) FROM (SELECT DISTINCT string_split(line, ';')[1], string_split(line, ';')[3]
                                FROM landed_lines WHERE starts_with(path, 'films/')
                                AND len(string_split(line, ';')) > 3)) AS pairs)
"""


def _film_totals(spark, base_dir):
    films = _film_fields(spark, base_dir)
    return films.agg(
        F.count_distinct("title").alias("films"),
        F.count_distinct(F.when(F.col("valid"), F.struct("title", "location"))).alias("pairs"))


def film_location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct films over all lines, distinct valid (film, location) pairs, and their ratio.

    The film count deliberately includes titles seen only on short lines and
    the header line.
    """
    totals = _film_totals(spark, base_dir)
    return totals.select("films", "pairs",
                         F.try_divide(F.col("pairs").cast("double"), F.col("films")).alias("mean_locations"))


FILM_LOCATION_REPORT_SQL = """
WITH f AS (SELECT string_split(line, ';') AS s FROM landed_lines WHERE starts_with(path, 'films/')),
pairs AS (SELECT DISTINCT s[1] AS title, s[3] AS location FROM f WHERE len(s) > 3),
per AS (SELECT title, COUNT(*) AS n FROM pairs GROUP BY title),
tot AS (SELECT (SELECT COUNT(DISTINCT s[1]) FROM f) AS films, (SELECT COUNT(*) FROM pairs) AS npairs)
SELECT 1 AS section, CAST(row_number() OVER (ORDER BY n DESC, title) AS INTEGER) AS rank,
       '(' || n || ', ' || title || ')' AS line, CAST(n AS DOUBLE) AS value
FROM per WHERE n >= 20
UNION ALL SELECT 2, 1, 'Total number of films: ' || films, CAST(films AS DOUBLE) FROM tot
UNION ALL SELECT 2, 2, 'The average of film locations per film: ' || CAST(npairs / films AS VARCHAR),
                 npairs / films FROM tot
"""


def film_location_report(spark: SparkSession, base_dir: str, min_locations: int = 20,
                         output: str | None = None) -> DataFrame:
    """Report of films with many locations, then the film count and mean locations.

    Body lines read ``(n, title)`` ranked by n descending then title; the footer
    holds the totals. The lines are written in order to the text folder ``output``,
    by default a fresh one.
    """
    many = films_with_many_locations(spark, base_dir, min_locations)
    ranked = global_rank(many, [F.col("locations").desc(), F.col("title").asc()])
    body = ranked.select(
        F.lit(1).alias("section"), F.col("rank").cast("int").alias("rank"),
        F.format_string("(%d, %s)", F.col("locations"), F.col("title")).alias("line"),
        F.col("locations").cast("double").alias("value"))
    totals = _film_totals(spark, base_dir).select(
        "films", F.try_divide(F.col("pairs").cast("double"), F.col("films")).alias("mean"))
    footer = totals.select(F.explode(F.array(
        F.struct(F.lit(1).alias("rank"),
                 F.concat(F.lit("Total number of films: "), F.col("films").cast("string")).alias("line"),
                 F.col("films").cast("double").alias("value")),
        F.struct(F.lit(2).alias("rank"),
                 F.concat(F.lit("The average of film locations per film: "),
                          F.col("mean").cast("string")).alias("line"),
                 F.col("mean").alias("value")))).alias("r"))
    footer = footer.select(F.lit(2).alias("section"), "r.rank", "r.line", "r.value")
    report = body.unionByName(footer)
    write_lines(report, output or job_dir(spark, "film_location_report"), "line", ["section", "rank"])
    return report


CRIME_RATES_TYPED_SQL = """
SELECT path, line_no, s[1] AS city, CASE WHEN regexp_full_match(trim(s[2]), '[+-]?[0-9]+') THEN TRY_CAST(s[2] AS INTEGER) END AS cluster, TRY_CAST(s[3] AS DOUBLE) AS murder,
       CASE WHEN regexp_full_match(trim(s[4]), '[+-]?[0-9]+') THEN TRY_CAST(s[4] AS INTEGER) END AS assault, CASE WHEN regexp_full_match(trim(s[5]), '[+-]?[0-9]+') THEN TRY_CAST(s[5] AS INTEGER) END AS urban_pop,
       TRY_CAST(s[6] AS DOUBLE) AS rape, CAST(len(s) AS INTEGER) AS fields
FROM (SELECT path, line_no, string_split(line, ',') AS s FROM landed_lines
      WHERE starts_with(path, 'crime/') AND line_no > 1)
"""

# Columns of the crime-rate files, in header order, with their types.
CRIME_COLUMNS = [("city", "string"), ("cluster", "int"), ("murder", "double"),
                 ("assault", "int"), ("urban_pop", "int"), ("rape", "double")]


def crime_fields(lines: DataFrame) -> DataFrame:
    """Crime-rate data lines split on every comma, each field cast to its column type."""
    fields = split_literal("line", ",")
    typed = [F.get(fields, i).alias(name) if kind == "string"
             else F.get(fields, i).try_cast(kind).alias(name)
             for i, (name, kind) in enumerate(CRIME_COLUMNS)]
    return data_lines(lines).select("path", "line_no", *typed, F.size(fields).alias("fields"))


def crime_rates_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime-rate files read by header; a field that does not parse becomes null."""
    return crime_fields(_lines(spark, base_dir, "crime"))


def station_records(lines: DataFrame) -> DataFrame:
    """Station snapshot lines with ``id`` (field 0) and free docks ``libres`` (field 7)."""
    fields = csv_fields("line")
    rows = data_lines(lines).select(
        "path", "line_no", F.get(fields, 0).alias("id"), F.get(fields, 7).alias("libres"))
    return rows.withColumn(
        "json", F.to_json(F.struct("id", "libres"), {"ignoreNullFields": "false"}))


def station_feed_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bike-station row of the snapshots as a JSON text of its id and free docks."""
    return station_records(_lines(spark, base_dir, "stations"))


# Declared subset of restaurant fields; other members of the objects are skipped.
RESTAURANT_SCHEMA = "borough STRING, cuisine STRING, name STRING, restaurant_id STRING"


def restaurant_records(lines: DataFrame) -> DataFrame:
    """Parse restaurant JSON lines with the declared fields; invalid lines are left out."""
    parsed = lines.select("path", "line_no", parse_object("line", RESTAURANT_SCHEMA).alias("r"))
    return (parsed.where(F.col("r").isNotNull())
            .select("path", "line_no", "r.borough", "r.cuisine", "r.name", "r.restaurant_id"))


def restaurants_by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants per borough (null borough forms its own row)."""
    records = restaurant_records(_lines(spark, base_dir, "restaurants"))
    return count_by(records, "borough", name="restaurants")


def restaurants_of_cuisine(spark: SparkSession, base_dir: str, cuisine: str = "American") -> DataFrame:
    """Name and borough of each restaurant of one cuisine."""
    records = restaurant_records(_lines(spark, base_dir, "restaurants"))
    return (records.where(F.col("cuisine") == cuisine)
            .select("path", "line_no", "restaurant_id", "name", "borough"))


RESTAURANTS_BY_BOROUGH_SQL = """
SELECT line->>'borough' AS borough, COUNT(*) AS restaurants
FROM landed_lines
WHERE starts_with(path, 'restaurants/') AND json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 1
"""

RESTAURANTS_OF_CUISINE_SQL = """
SELECT path, line_no, line->>'restaurant_id' AS restaurant_id, line->>'name' AS name, line->>'borough' AS borough
FROM landed_lines
WHERE starts_with(path, 'restaurants/') AND json_valid(line) AND json_type(line) = 'OBJECT'
  AND line->>'cuisine' = 'American'
"""
