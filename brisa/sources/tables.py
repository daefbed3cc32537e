"""Declared schemas of the project tables and readers that apply them.

Tables are stored as ``<base_dir>/<name>.parquet``. Declaring the schema keeps the
read free of inference and fixes the column types every job relies on; Parquet
column pruning and predicate pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of each table, as Spark DDL, in stored column order.
SCHEMAS = {
    "airports": "airport_id BIGINT, ident STRING, type STRING, name STRING, latitude_deg DOUBLE, "
                "longitude_deg DOUBLE, elevation_ft INT, continent STRING, iso_country STRING, "
                "iso_region STRING, municipality STRING, scheduled_service STRING, gps_code STRING, "
                "iata_code STRING, local_code STRING, home_link STRING, wikipedia_link STRING, "
                "keywords STRING",
    "countries": "country_id BIGINT, code STRING, name STRING, continent STRING, wikipedia_link STRING, "
                 "keywords STRING",
    "landed_lines": "path STRING, line_no BIGINT, line STRING",
    "tweets": "tweet_id BIGINT, user_name STRING, tweet STRING, date_time STRING",
    "incidents": "pd_id BIGINT, incident_num BIGINT, category STRING, descript STRING, "
                 "day_of_week STRING, date STRING, time STRING, pd_district STRING, "
                 "resolution STRING, address STRING, x DOUBLE, y DOUBLE",
    "neighbourhoods": "zone_id BIGINT, name STRING, geometry STRING",
    "profiles": "profile_id BIGINT, age INT, sex STRING, status STRING, orientation STRING, "
                "body_type STRING, diet STRING, drinks STRING, drugs STRING, education STRING, "
                "height DOUBLE, income INT, job STRING, location STRING, offspring STRING, "
                "pets STRING, religion STRING, smokes STRING, speaks STRING, essay0 STRING, "
                "essay1 STRING, essay2 STRING",
    "readings": "sensor STRING, value DOUBLE, ts TIMESTAMP",
    "reading_arrivals": "sensor STRING, value DOUBLE, ts TIMESTAMP, arrived TIMESTAMP",
    "devices": "device_id STRING, floor_id STRING, room_id STRING, kind STRING",
    "messages": "seq BIGINT, topic STRING, payload BINARY, ts TIMESTAMP, qos INT",
    "shifts": "plan_id BIGINT, day INT, employee_id INT, start INT, duration INT",
    "labelled_points": "point_id BIGINT, label INT, features ARRAY<DOUBLE>, target DOUBLE",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one project table as a stream of files with its declared schema.

    The source watches ``base_dir`` for files named like the table, so new part
    files landing there are picked up by later micro-batches.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet*"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base_dir)
