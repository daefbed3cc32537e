"""Nearest places on the globe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.operators.neighbours import knn_join

EARTH_KM = 6371.0
TIE_KM = 1e-6
TIED_PLACES = 8         # different places at the same distance that are told apart by id


def nearest_place(rows: DataFrame, targets: DataFrame, id_col: str, latitude: str, longitude: str) -> DataFrame:
    """Add nearest_id and distance_km: the nearest target with another id, along the great circle.

    Rows at one place are searched for once, as points in space, so neither the date
    line nor a pole stands between neighbours. Distances that differ by less than
    TIE_KM tie and the smallest id wins. Both columns are null for rows without a
    position and where there is no other target.
    """
    place = [F.col(latitude), F.col(longitude)]
    lat, lon = (F.radians(c) for c in place)
    point = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))

    def placed(df):
        return df.where(place[0].isNotNull() & place[1].isNotNull())

    # A row leaves out itself at most, so two targets of each place are enough.
    first = Window.partitionBy(*place).orderBy(id_col)
    known = (placed(targets).select(id_col, latitude, longitude).distinct().withColumn("_n", F.row_number().over(first))
             .where("_n <= 2").select(id_col, point.alias("features")))
    places = (placed(rows).groupBy(latitude, longitude).agg(F.min(id_col).alias("_place"))
              .withColumn("features", point))
    places, known = places.checkpoint(), known.checkpoint()
    if known.isEmpty():
        return rows.withColumns({"nearest_id": F.lit(None).cast("long"), "distance_km": F.lit(None).cast("double")})
    near = places.join(_neighbours(places, known, id_col), "_place").select(latitude, longitude, "_near")
    others = F.filter("_near", lambda x: x["id"] != F.col(id_col))
    least = F.array_min(F.transform(others, lambda x: x["km"]))
    best = F.array_min(F.transform(F.filter(others, lambda x: x["km"] <= least + TIE_KM), lambda x: x["id"]))
    return (rows.join(near, [latitude, longitude], "left")
            .withColumn("nearest_id", best).withColumn("distance_km", least).drop("_near"))


def _neighbours(places: DataFrame, known: DataFrame, id_col: str) -> DataFrame:
    """The nearest targets of each place with their distances, a short list."""
    pairs = knn_join(places.withColumnRenamed("_place", "point_id"), known.withColumnRenamed(id_col, "point_id"),
                     2 * TIED_PLACES)
    km = 2 * EARTH_KM * F.asin(F.least(F.col("distance") / 2, F.lit(1.0)))
    return (pairs.groupBy(F.col("query_id").alias("_place"))
            .agg(F.collect_list(F.struct(F.col("neighbour_id").alias("id"), km.alias("km"))).alias("_near")))
