"""Readers for raw files: text, CSV (RFC 4180 quoting: inferred, all-string, declared, lenient), TSV,
JSON lines (inferred or declared subset), LibSVM, GeoJSON feature collections
and text lines from a TCP socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file or every file of a folder."""
    return spark.read.text(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header and inferred column types (costs one extra pass over the data)."""
    return (spark.read.option("header", "true").option("inferSchema", "true").option("sep", sep)
            .option("escape", '"').csv(path))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; every column stays a string."""
    return spark.read.option("header", "true").option("escape", '"').csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """CSV with a declared schema; the header line, if any, is skipped."""
    return spark.read.schema(schema).option("header", str(header).lower()).option("escape", '"').csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless tab-separated file with a declared schema."""
    return spark.read.schema(schema).option("sep", "\t").option("header", "false").csv(path)


def read_csv_lenient(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV without the first line of each file and without malformed lines.

    Empty text fields are texts; empty numbers are malformed. Each line is parsed whole with ``from_csv`` and a corrupt-record field, so
    a line is kept only when every declared column parses, whichever columns a
    later query reads (the plain DROPMALFORMED mode checks only those).
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ", _corrupt STRING"
    # One column that takes the whole line; the reader itself leaves out the first line of each file.
    body = (spark.read.schema("value STRING").option("header", "true").option("sep", "\u0001").option("quote", "")
            .option("escape", "\u0001").csv(path).where(F.col("value").isNotNull()))
    parsed = body.select(
        F.from_csv("value", ddl, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("r"),
        F.size(F.split("value", ",", -1)).alias("_fields"))
    ok = F.col("r._corrupt").isNull() & (F.col("_fields") == len(schema.fields))
    texts = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    for name in schema.names:
        if name not in texts:
            ok = ok & F.col(f"r.{name}").isNotNull()
    # An empty field is parsed as null.
    return parsed.where(ok).select(*[F.coalesce(F.col(f"r.{name}"), F.lit("")).alias(name) if name in texts
                                     else F.col(f"r.{name}").alias(name) for name in schema.names])


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema."""
    return spark.read.json(path)


def read_json_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines reading only the declared fields; others are skipped while parsing."""
    return spark.read.schema(schema).json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors as ``label`` and ``features``."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollections: its properties and geometry text.

    Each file is one JSON document (not splittable, like any multi-line JSON);
    geometries stay JSON text whatever their nesting depth, ready for
    ``functions.geometry.multipolygon``.
    """
    schema = "struct<features: array<struct<properties: map<string, string>, geometry: string>>>"
    docs = spark.read.option("wholetext", "true").text(path)
    parsed = docs.select(F.explode(F.from_json("value", schema)["features"]).alias("f"))
    return parsed.select(F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry"))


def socket_lines(spark: SparkSession, host: str, port: int, timestamps: bool = True) -> DataFrame:
    """Text lines from a TCP socket as a stream, optionally stamped with arrival time."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", str(timestamps).lower()).load())
