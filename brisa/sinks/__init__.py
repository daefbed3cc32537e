"""Writers: text reports, CSV and JSON exports, table replacement, intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.session import job_dir


def write_lines(df: DataFrame, path: str, line_col: str, order: Sequence[str]) -> None:
    """Write one text line per row, in ``order``, as part files under ``path``.

    The sort range-partitions the rows, so part-00000, part-00001, ... hold
    consecutive slices and reading them in name order gives the full order.
    Fails if ``path`` already exists.
    """
    (df.orderBy(*[F.col(c) for c in order]).select(F.col(line_col).alias("value"))
     .write.mode("errorifexists").text(path))


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Partitioned CSV; fields with commas, quotes or line breaks are quoted; nulls empty;
    leading and trailing spaces kept."""
    (df.write.mode("errorifexists").option("header", str(header).lower())
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Partitioned JSON lines, UTF-8; null members are omitted."""
    df.write.mode("errorifexists").json(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``.

    Never point ``path`` at files ``df`` is still reading: overwrite deletes
    them before the new rows are computed.
    """
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared one and read it back.

    What was drawn, sampled or numbered while writing is fixed from then on, and
    lost executors cost no more than their own tasks.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
