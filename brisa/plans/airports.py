"""Airport reports: large airports per country, type breakdowns, name search, SQL select."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.relational import count_by, global_rank, lookup_counts, top_by_lookup, top_k
from brisa.operators.sphere import nearest_place
from brisa.session import job_dir
from brisa.sinks import write_lines
from brisa.sources.tables import read_table

LARGE_AIRPORTS_BY_COUNTRY_SQL = """
SELECT name, airports, CAST(row_number() OVER (ORDER BY airports DESC, name) AS INTEGER) AS rank
FROM (SELECT c.name, COUNT(*) AS airports
      FROM airports a JOIN countries c ON c.code = a.iso_country
      WHERE a.type = 'large_airport' GROUP BY c.name)
ORDER BY airports DESC, name LIMIT 10
"""


def large_airports_by_country(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` country names by number of large airports.

    Airports are counted per country code before the join (the fact table is
    reduced to one row per code), then the counts are summed per country name so
    that codes sharing a name add up.
    """
    airports = read_table(spark, base_dir, "airports").where(F.col("type") == "large_airport")
    countries = read_table(spark, base_dir, "countries").select("code", "name")
    ranked = top_by_lookup(airports, countries, "iso_country", "code", "name", k=k, name="airports")
    return ranked.select("name", "airports", "rank")


LARGE_AIRPORTS_BY_CODE_SQL = """
SELECT code, name, label, airports, CAST(row_number() OVER (ORDER BY airports DESC, code) AS INTEGER) AS rank
FROM (SELECT c.code, replace(c.name, '"', '') AS name,
             CASE WHEN length(replace(c.name, '"', '')) >= 14 THEN replace(c.name, '"', '')
                  ELSE lpad(replace(c.name, '"', ''), 14, ' ') END AS label,
             n.airports
      FROM (SELECT iso_country, COUNT(*) AS airports FROM airports
            WHERE type = 'large_airport' AND iso_country IS NOT NULL GROUP BY iso_country) n
      JOIN countries c ON c.code = n.iso_country)
ORDER BY airports DESC, code LIMIT 10
"""


def right_align(column, width: int):
    """Pad on the left to ``width`` characters, never truncating longer text."""
    return F.format_string(f"%{width}s", column)


def large_airports_by_code(spark: SparkSession, base_dir: str, k: int = 10, width: int = 14) -> DataFrame:
    """Large airports per country code, labelled with the cleaned country name.

    One row per code, so two codes sharing a name stay separate rows.
    """
    airports = read_table(spark, base_dir, "airports").where(F.col("type") == "large_airport")
    countries = read_table(spark, base_dir, "countries").select("code", "name")
    joined = lookup_counts(airports, countries, "iso_country", "code", name="airports")
    cleaned = joined.select("code", F.replace(F.col("name"), F.lit('"'), F.lit("")).alias("name"), "airports")
    ranked = top_k(cleaned, [F.col("airports").desc(), F.col("code").asc()], k)
    return ranked.select("code", "name", right_align(F.col("name"), width).alias("label"),
                         "airports", "rank")


AIRPORTS_PER_COUNTRY_SQL = """
SELECT iso_country, COUNT(*) AS airports FROM airports GROUP BY iso_country
"""


def airports_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports per country code; null and unknown codes keep their own rows."""
    airports = read_table(spark, base_dir, "airports")
    return count_by(airports, "iso_country", name="airports")


AIRPORT_NAME_SEARCH_SQL = """
SELECT airport_id, ident, name, type, iso_country FROM airports WHERE contains(name, 'Airport')
"""


def airport_name_search(spark: SparkSession, base_dir: str, text: str = "Airport") -> DataFrame:
    """Airports whose name contains ``text`` (case-sensitive substring)."""
    airports = read_table(spark, base_dir, "airports")
    return (airports.where(F.col("name").contains(text))
            .select("airport_id", "ident", "name", "type", "iso_country"))


AIRPORTS_SQL_SELECT_SQL = """
SELECT airport_id, name, type, municipality, iata_code FROM airports WHERE iso_country = 'XU'
"""


def airports_sql_select(spark: SparkSession, base_dir: str, country: str = "XU") -> DataFrame:
    """Airports of one country chosen by a SQL statement over a temporary view."""
    read_table(spark, base_dir, "airports").createOrReplaceTempView("airports_view")
    return spark.sql(
        "SELECT airport_id, name, type, municipality, iata_code FROM airports_view "
        "WHERE iso_country = :country", args={"country": country})


COUNTRY_AIRPORT_TYPES_SQL = """
SELECT type, COUNT(*) AS airports, type || ': ' || COUNT(*) AS line,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, type) AS INTEGER) AS rank
FROM airports WHERE iso_country = 'XU' GROUP BY type
"""


def country_airport_types(spark: SparkSession, base_dir: str, country: str = "XU",
                          output: str | None = None) -> DataFrame:
    """Airport types of one country with counts, most frequent first.

    The ``type: n`` lines are also written in rank order to the text folder
    ``output``, by default a fresh one.
    """
    airports = read_table(spark, base_dir, "airports").where(F.col("iso_country") == country)
    counts = count_by(airports, "type", name="airports")
    ranked = global_rank(counts, [F.col("airports").desc(), F.col("type").asc()])
    result = ranked.select(
        "type", "airports",
        F.concat(F.col("type"), F.lit(": "), F.col("airports").cast("string")).alias("line"),
        F.col("rank").cast("int").alias("rank"))
    write_lines(result, output or job_dir(spark, "country_airport_types"), "line", ["rank"])
    return result


def nearest_large_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest other large airport of every airport, in whatever country."""
    airports = read_table(spark, base_dir, "airports").select("airport_id", "type", "latitude_deg", "longitude_deg")
    large = airports.where(F.col("type") == "large_airport")
    return nearest_place(airports, large, "airport_id", "latitude_deg", "longitude_deg").select(
        "airport_id", "nearest_id", "distance_km")
