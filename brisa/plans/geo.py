"""Incidents placed in neighbourhood polygons: matches, counts per zone and
drug-family counts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.crosstab import zero_filled
from brisa.operators.geo import point_in_polygon_join
from brisa.plans.incidents import family_members, family_names, member_rows
from brisa.sources.tables import read_table


def incident_neighbourhood_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every incident row matched to each neighbourhood containing its point."""
    incidents = read_table(spark, base_dir, "incidents").select("pd_id", "x", "y")
    zones = read_table(spark, base_dir, "neighbourhoods")
    return point_in_polygon_join(incidents, zones).select("pd_id", "zone_id", "name")


def neighbourhood_incident_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows inside each neighbourhood; every zone listed, 0 when empty."""
    incidents = read_table(spark, base_dir, "incidents").select("x", "y")
    zones = read_table(spark, base_dir, "neighbourhoods")
    hits = point_in_polygon_join(incidents, zones)
    counts = hits.groupBy("zone_id", "name").agg(F.count(F.lit(1)).alias("incidents"))
    return zero_filled(counts, zones.select("zone_id", "name"), ["zone_id", "name"], "incidents")


def neighbourhood_drug_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member rows of each drug family inside each neighbourhood, zero-filled."""
    incidents = read_table(spark, base_dir, "incidents")
    zones = read_table(spark, base_dir, "neighbourhoods")
    rows = member_rows(incidents, family_members(incidents)).select("family", "x", "y")
    hits = point_in_polygon_join(rows, zones)
    counts = hits.groupBy("zone_id", "name", "family").agg(F.count(F.lit(1)).alias("n"))
    grid = zones.select("zone_id", "name",
                        F.explode(F.array(*[F.lit(f) for f in family_names()])).alias("family"))
    return zero_filled(counts, grid, ["zone_id", "name", "family"]).select("zone_id", "name", "family", "n")
