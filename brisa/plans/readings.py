"""Sensor readings encoded for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.sources.tables import read_table

# ISO-8601 in UTC with microseconds, as written into the JSON documents.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_readings(readings: DataFrame) -> DataFrame:
    """Each reading as a JSON object of sensor, value (null kept) and ISO-8601 UTC time."""
    doc = F.to_json(F.struct("sensor", "value", "ts"),
                    {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC"})
    return readings.select("sensor", "ts", doc.alias("json"))


def readings_as_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor reading as one JSON object, nulls kept and time as text."""
    return encode_readings(read_table(spark, base_dir, "readings"))
