"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import gc
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.session import job_dir
from brisa.sources.tables import table_path

# Identifiers that fit this many rows are joined by broadcast (about 8 bytes each); more are shuffled.
BROADCAST_ROWS = 1_000_000
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()      # of the tables written in this run


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table as stored."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The table survives lost executors and cuts the lineage, so later steps don't
    repeat the work that made it.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`kept` wrote in this run, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    It learns which ones those are only when garbage is collected in the driver.
    """
    gc.collect()
    spark._jvm.System.gc()


def bounded(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most BROADCAST_ROWS short rows, else unchanged."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def fold(column: str | Column, parts: int) -> Column:
    """A well-spread number from 0 to parts - 1 for each value."""
    return F.pmod(F.xxhash64(F.col(column) if isinstance(column, str) else column), F.lit(parts))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one when ``df`` already has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
