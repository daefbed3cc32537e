"""Landed raw text files, one row per line: ``(path, line_no, line)``.

Each helper selects one folder of the landing area and turns its lines into
typed rows with Column expressions only, so parsing stays inside whole-stage
code generation and the folder filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Splits on a comma outside double quotes (RFC 4180 style quoting).
CSV_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def folder(lines: DataFrame, name: str) -> DataFrame:
    """Lines of the files below ``name/``."""
    return lines.where(F.col("path").startswith(f"{name}/"))


def split_literal(column: Column | str, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty pieces."""
    col = F.col(column) if isinstance(column, str) else column
    return F.split(col, _regex_quote(sep), -1)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def unquote_csv_field(field: Column) -> Column:
    """Strip the enclosing quotes of a CSV field and undo doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2 ** 31 - 1), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(column: Column | str) -> Column:
    """Fields of one CSV line with double-quote quoting, quotes removed."""
    col = F.col(column) if isinstance(column, str) else column
    return F.transform(F.split(col, CSV_COMMA, -1), unquote_csv_field)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header line of each file."""
    return lines.where(F.col("line_no") > 1)
