"""Named jobs over the project tables.

Each job takes ``(spark, base_dir, **parameters)``, reads the tables it needs from
``base_dir`` and returns a DataFrame. Jobs that also write an output take the
target folder as a parameter. Where a job's answer can be stated in SQL, the
module holds that SQL as a constant named after what it computes; the test
suite runs it in DuckDB over the same Parquet files and compares.
"""
