"""Dating-profile analyses: outlier removal, shares, age summaries, histogram,
male share by age, basic column operations and CSV / JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.relational import (count_by, drop_columns_containing, drop_where, rename_columns,
                                        share_of_total, strict_range)
from brisa.session import job_dir
from brisa.sinks import replace_table, write_csv, write_json
from brisa.sources.tables import SCHEMAS, read_table, table_path

OUTLIER_AGE = 80


def _profiles(spark, base_dir):
    return read_table(spark, base_dir, "profiles")


def without_outliers(profiles: DataFrame, max_age: int = OUTLIER_AGE) -> DataFrame:
    """Profiles without ages above ``max_age``; a null age stays."""
    return drop_where(profiles, F.col("age") > max_age)


PROFILE_AGE_RANGE_SQL = "SELECT profile_id, age, sex, location FROM profiles WHERE age > 80"


def profile_age_range(spark: SparkSession, base_dir: str, gt: int | None = OUTLIER_AGE,
                      lt: int | None = None) -> DataFrame:
    """Profiles with ``gt < age < lt`` (either bound optional); null ages never match."""
    return strict_range(_profiles(spark, base_dir), "age", gt, lt).select("profile_id", "age", "sex", "location")


def profile_outlier_removal(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Delete profiles older than 80 and store the rest as the replacement profile table.

    The result is written to ``output`` (a fresh folder below the shared folder
    when unset), replacing previous content there, and the stored table is
    returned. Writing onto the table being read is refused.
    """
    source = table_path(base_dir, "profiles")
    target = output or job_dir(spark, "profiles")
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("the replacement table must not overwrite the profiles being read")
    replace_table(without_outliers(_profiles(spark, base_dir)), target)
    stored = spark.read.schema(SCHEMAS["profiles"]).parquet(target)
    first = ["profile_id", "age", "sex", "location", "income"]
    return stored.select(*first, *[c for c in stored.columns if c not in first])


PROFILE_SEX_SHARES_SQL = """
SELECT sex, COUNT(*) AS profiles, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM profiles WHERE NOT coalesce(age > 80, false) GROUP BY sex
"""


def profile_sex_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles and share per sex after removing outliers, shares of the new total."""
    counts = count_by(without_outliers(_profiles(spark, base_dir)), "sex", name="profiles")
    return share_of_total(counts, "profiles")


PROFILE_AGE_SUMMARY_SQL = """
SELECT COUNT(age) AS n, AVG(age) AS mean, STDDEV_SAMP(age) AS stddev, MIN(age) AS min,
       quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3,
       MAX(age) AS max
FROM profiles
"""


def profile_age_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of ages."""
    q = F.percentile(F.col("age"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = _profiles(spark, base_dir).agg(
        F.count("age").alias("n"), F.avg("age").alias("mean"), F.stddev_samp("age").alias("stddev"),
        F.min("age").alias("min"), q.alias("q"), F.max("age").alias("max"))
    return stats.select("n", "mean", "stddev", "min", F.col("q")[0].alias("q1"),
                        F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


PROFILE_AGE_BY_SEX_SQL = """
SELECT sex, COUNT(*) AS profiles, AVG(age) AS mean_age, quantile_cont(age, 0.5) AS median_age
FROM profiles WHERE age IS NOT NULL AND age <= 80 GROUP BY sex
"""


def profile_age_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and exact median age per sex, outliers and null ages removed."""
    kept = _profiles(spark, base_dir).where(F.col("age").isNotNull() & (F.col("age") <= OUTLIER_AGE))
    return kept.groupBy("sex").agg(F.count(F.lit(1)).alias("profiles"), F.avg("age").alias("mean_age"),
                                   F.median("age").cast("double").alias("median_age"))


PROFILE_AGE_HISTOGRAM_SQL = """
WITH k AS (SELECT sex, age FROM profiles WHERE age IS NOT NULL AND age <= 80),
lo AS (SELECT MIN(age) AS lo FROM k)
SELECT sex, CAST(lo + floor((age - lo) / 1) * 1 AS INTEGER) AS bin_start, COUNT(*) AS profiles
FROM k, lo GROUP BY 1, 2
"""


def profile_age_histogram(spark: SparkSession, base_dir: str, width: int = 1) -> DataFrame:
    """Profiles per sex on half-open age bins of ``width`` starting at the youngest age."""
    kept = _profiles(spark, base_dir).where(F.col("age").isNotNull() & (F.col("age") <= OUTLIER_AGE))
    lo = kept.select(F.min("age")).scalar()
    start = (lo + F.floor((F.col("age") - lo) / F.lit(width)) * F.lit(width)).cast("int")
    return kept.groupBy("sex", start.alias("bin_start")).agg(F.count(F.lit(1)).alias("profiles"))


PROFILE_MALE_SHARE_BY_AGE_SQL = """
SELECT age, COUNT(*) AS n, COUNT(*) FILTER (WHERE sex = 'm') AS males,
       CASE WHEN COUNT(*) >= 100 THEN (COUNT(*) FILTER (WHERE sex = 'm')) / COUNT(*) END AS male_share
FROM profiles WHERE age IS NOT NULL AND age <= 80 GROUP BY age
"""


def profile_male_share_by_age(spark: SparkSession, base_dir: str, min_support: int = 100) -> DataFrame:
    """Share of male profiles per age; null when fewer than ``min_support`` profiles."""
    kept = _profiles(spark, base_dir).where(F.col("age").isNotNull() & (F.col("age") <= OUTLIER_AGE))
    counts = kept.groupBy("age").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col("sex") == "m").alias("males"))
    return counts.withColumn("male_share", F.when(F.col("n") >= min_support,
                                                  F.col("males") / F.col("n")))


PROFILE_BASIC_COLUMNS_SQL = """
SELECT profile_id, age, age + 2 AS age_plus_2, age > 50 AS senior, location,
       length(location) > 4 AS long_location, starts_with(location, 'L') AS l_location, pets AS owner
FROM profiles
"""


def profile_basic_columns(spark: SparkSession, base_dir: str, prefix: str = "L") -> DataFrame:
    """Derived, flagged, renamed and dropped columns of the profiles."""
    profiles = drop_columns_containing(_profiles(spark, base_dir), "essay")
    derived = profiles.withColumns({
        "age_plus_2": F.col("age") + 2,
        "senior": F.col("age") > 50,
        "long_location": F.length("location") > 4,
        "l_location": F.col("location").startswith(prefix),
    })
    renamed = rename_columns(derived, {"pets": "owner", "no_such_column": "ignored"})
    return renamed.select("profile_id", "age", "age_plus_2", "senior", "location", "long_location",
                          "l_location", "owner")


def profile_export_csv(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write profiles without essay columns as headerless CSV part files.

    Fails if ``output`` exists. Returns the rows read back from the files with
    the same schema, which equal the written rows.
    """
    rows = drop_columns_containing(_profiles(spark, base_dir), "essay")
    target = output or job_dir(spark, "profile_export_csv")
    write_csv(rows, target, header=False)
    return (spark.read.schema(rows.schema).option("header", "false").option("multiLine", "true")
            .option("escape", '"').csv(target))


def profile_export_json(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write all profile columns as JSON-lines part files; fails if ``output`` exists.

    Returns the rows read back from the files with the table schema.
    """
    rows = _profiles(spark, base_dir)
    target = output or job_dir(spark, "profile_export_json")
    write_json(rows, target)
    stored = spark.read.schema(rows.schema).json(target)
    first = ["profile_id", "age", "sex", "essay0", "location"]
    return stored.select(*first, *[c for c in stored.columns if c not in first])
