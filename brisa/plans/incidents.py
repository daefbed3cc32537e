"""Police-incident analyses: 30-day buckets, crosstabs and their margins,
percentile cuts, drug-pattern families and their series, correlations,
period comparisons, GeoJSON points, and ordered extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.dates import day_bucket, parse_mdy
from brisa.operators.itemsets import frequent_sets
from brisa.operators.crosstab import (above_own_cut, crosstab, dimension_values, percentile_cut, scaled_within,
                                      share_within, zero_filled, zscore_within)
from brisa.operators.linkage import average_linkage
from brisa.operators.relational import count_by, top_k
from brisa.operators.series import pairwise_correlation, profile_distances
from brisa.session import job_dir
from brisa.sinks import replace_table
from brisa.sources.tables import read_table

NARCOTICS = "DRUG/NARCOTIC"

# Drug families and the text each one's descriptions contain (case ignored).
DRUG_FAMILIES = [
    ("BARBITUATES", "BARBITUATES"),
    ("HEROIN", "HEROIN"),
    ("HALLUCINOGENIC", "HALLUCINOGENIC"),
    ("AMPHETAMINE", "AMPHETAMINE"),
    ("METHADONE", "METHADONE"),
    ("OPIUM", "OPIUM"),
    ("OPIATES", "OPIATES"),
    ("WEED", "MARIJUANA"),
    ("COKE", "COCAINE"),
    ("CRACK", "BASE/ROCK"),
]

# Comparison periods as open month intervals; ``d`` is the number of months
# with incidents minus 120, so the two older periods shift with the data span.
DEFAULT_PERIODS = (("oldest", 40, 40), ("old", 80, 80), ("new", 120, None))

BUCKET_DAYS = 30


def _incidents(spark, base_dir):
    return read_table(spark, base_dir, "incidents")


def with_months(incidents: DataFrame, width: int = BUCKET_DAYS) -> DataFrame:
    """Add ``day`` (parsed date) and ``month`` (30-day bucket from the earliest date).

    The earliest date is taken over the whole input before any filter, as a
    scalar subquery, so later filters never shift the buckets.
    """
    dated = incidents.withColumn("day", parse_mdy("date"))
    first = dated.select(F.min("day")).scalar()
    return dated.withColumn("month", day_bucket(F.col("day"), first, width))


def family_names() -> list[str]:
    return [name for name, _ in DRUG_FAMILIES]


def matching_families(descript) -> F.Column:
    """Array of the families whose pattern occurs in a description, case ignored."""
    col = F.col(descript) if isinstance(descript, str) else descript
    low = F.lower(col)
    tags = [F.when(low.contains(pattern.lower()), F.lit(name)) for name, pattern in DRUG_FAMILIES]
    return F.filter(F.array(*tags), lambda t: t.isNotNull())


def family_members(incidents: DataFrame, min_rows: int = 2) -> DataFrame:
    """(family, descript, n): narcotics descriptions with at least ``min_rows`` rows per matching family."""
    drug = incidents.where(F.col("category") == NARCOTICS)
    counts = drug.groupBy("descript").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    return counts.select(F.explode(matching_families("descript")).alias("family"), "descript", "n")


def member_rows(incidents: DataFrame, members: DataFrame) -> DataFrame:
    """Narcotics rows once per family their description belongs to.

    ``members`` has one row per (family, description): a dimension whose
    broadcast Spark decides from its measured size, with a shuffle join beyond.
    """
    drug = incidents.where(F.col("category") == NARCOTICS)
    return drug.join(members.select("family", "descript"), "descript")


def _families_array():
    return F.array(*[F.lit(n) for n in family_names()])


INCIDENTS_PER_CATEGORY_SQL = "SELECT category, COUNT(*) AS incidents FROM incidents GROUP BY category"


def incidents_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows per category."""
    return count_by(_incidents(spark, base_dir), "category", name="incidents")


_DAY = "CAST(strptime(substr(date, 1, 10), '%m/%d/%Y') AS DATE)"

INCIDENT_DATE_RANGE_SQL = f"""
SELECT MIN({_DAY}) AS first_date, MAX({_DAY}) AS last_date,
       CAST(date_diff('day', MIN({_DAY}), MAX({_DAY})) AS INTEGER) AS span_days FROM incidents
"""


def incident_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest incident date and the days between them."""
    days = _incidents(spark, base_dir).select(parse_mdy("date").alias("day"))
    span = days.agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    return span.withColumn("span_days", F.datediff("last_date", "first_date"))


_MONTHS_CTE = f"""
m AS (SELECT *, {_DAY} AS day FROM incidents),
d0 AS (SELECT MIN(day) AS d0 FROM m),
mm AS (SELECT m.*, CAST(floor(date_diff('day', d0, day) / 30) AS INTEGER) AS month,
              CAST(date_diff('day', d0, day) AS INTEGER) AS days, d0 FROM m, d0)
"""

INCIDENT_MONTHS_SQL = f"""
WITH {_MONTHS_CTE}
SELECT pd_id, category, descript, pd_district, day, days, month,
       CAST(d0 + INTERVAL (30 * month) DAY AS DATE) AS month_start,
       strftime(d0 + INTERVAL (30 * month) DAY, '%Y') || '-' ||
       CAST(month(d0 + INTERVAL (30 * month) DAY) AS VARCHAR) AS month_label
FROM mm
"""


def incident_months(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Incidents with parsed date, day offset, 30-day bucket, bucket start and label.

    The prepared rows are written to ``output`` (a fresh folder below the
    shared folder when unset), replacing earlier content, and read back.
    """
    dated = _incidents(spark, base_dir).withColumn("day", parse_mdy("date"))
    first = dated.select(F.min("day")).scalar()
    days = F.datediff(F.col("day"), first)
    month = F.floor(days / F.lit(BUCKET_DAYS)).cast("int")
    start = F.date_add(first, (F.col("month") * BUCKET_DAYS).cast("int"))
    prepared = (dated.select("pd_id", "category", "descript", "pd_district", "day",
                             days.alias("days"), month.alias("month"))
                .withColumn("month_start", start)
                .withColumn("month_label", F.concat_ws("-", F.year("month_start").cast("string"),
                                                       F.month("month_start").cast("string"))))
    target = output or job_dir(spark, "incident_months")
    replace_table(prepared, target)
    return spark.read.schema(prepared.schema).parquet(target)


INCIDENT_CROSSTAB_SQL = """
WITH r AS (SELECT descript, pd_district FROM incidents WHERE pd_district IS NOT NULL),
g AS (SELECT d.descript, p.pd_district FROM (SELECT DISTINCT descript FROM r) d, (SELECT DISTINCT pd_district FROM r) p)
SELECT g.descript, g.pd_district, COUNT(r.descript) AS n
FROM g LEFT JOIN r ON r.descript = g.descript AND r.pd_district = g.pd_district GROUP BY 1, 2
"""


def _district_rows(spark, base_dir):
    return _incidents(spark, base_dir).where(F.col("pd_district").isNotNull()).select("descript", "pd_district")


def incident_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled description x district counts over rows with a district."""
    return crosstab(_district_rows(spark, base_dir), "descript", "pd_district")


INCIDENT_CROSSTAB_MARGINS_SQL = """
SELECT 'descript' AS kind, descript AS value, COUNT(*) AS n FROM incidents WHERE pd_district IS NOT NULL GROUP BY 2
UNION ALL SELECT 'district', pd_district, COUNT(*) FROM incidents WHERE pd_district IS NOT NULL GROUP BY 2
UNION ALL SELECT 'all', NULL, COUNT(*) FROM incidents WHERE pd_district IS NOT NULL
"""


def incident_crosstab_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row totals per description, column totals per district and the grand total.

    One pass over the rows with grouping sets.
    """
    rows = _district_rows(spark, base_dir)
    sets = rows.groupingSets([["descript"], ["pd_district"], []], "descript", "pd_district").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    kind = (F.when(F.col("gid") == 1, "descript").when(F.col("gid") == 2, "district").otherwise("all"))
    return sets.select(kind.alias("kind"), F.coalesce("descript", "pd_district").alias("value"), "n")


def _heavy_cells(rows: DataFrame, pct: float) -> DataFrame:
    totals = rows.groupBy("descript").agg(F.count(F.lit(1)).alias("total"))
    cut = percentile_cut(totals, "total", pct)
    heavy = totals.where(F.col("total") > cut)
    kept = rows.join(heavy.select("descript"), "descript", "left_semi")
    cells = crosstab(kept, "descript", "pd_district")
    return cells.join(heavy, "descript")


HEAVY_CROSSTAB_SQL = """
WITH r AS (SELECT descript, pd_district FROM incidents WHERE pd_district IS NOT NULL),
t AS (SELECT descript, COUNT(*) AS total FROM r GROUP BY 1),
h AS (SELECT * FROM t WHERE total > (SELECT quantile_cont(total, 0.98) FROM t)),
k AS (SELECT r.* FROM r JOIN h USING (descript)),
g AS (SELECT h.descript, p.pd_district, h.total FROM h, (SELECT DISTINCT pd_district FROM k) p)
SELECT g.descript, g.pd_district, COUNT(k.descript) AS n, g.total
FROM g LEFT JOIN k ON k.descript = g.descript AND k.pd_district = g.pd_district GROUP BY 1, 2, 4
"""


def heavy_crosstab(spark: SparkSession, base_dir: str, pct: float = 98) -> DataFrame:
    """Crosstab of the descriptions whose total is strictly above the ``pct`` percentile of totals."""
    return _heavy_cells(_district_rows(spark, base_dir), pct).select("descript", "pd_district", "n", "total")


DISTRICT_HEAVY_CROSSTAB_SQL = """
WITH c AS (SELECT descript, pd_district, COUNT(*) AS n FROM incidents
           WHERE pd_district IS NOT NULL AND descript IS NOT NULL GROUP BY 1, 2),
l AS (SELECT pd_district, list_sort(list(n)) AS v, 98 * (COUNT(*) - 1) AS p FROM c GROUP BY 1),
t AS (SELECT pd_district, v[p // 100 + 1] AS low, v[(p + 99) // 100 + 1] AS high, (p % 100) / 100.0 AS part FROM l)
SELECT descript, pd_district, n FROM c JOIN t USING (pd_district) WHERE n > low + part * (high - low)
"""


def district_heavy_crosstab(spark: SparkSession, base_dir: str, pct: float = 98) -> DataFrame:
    """Counts of the descriptions that are above the ``pct`` percentile of their own district."""
    rows = _district_rows(spark, base_dir).where(F.col("descript").isNotNull())
    counts = rows.groupBy("descript", "pd_district").agg(F.count(F.lit(1)).alias("n"))
    return above_own_cut(counts, "pd_district", pct)


INCIDENT_CATEGORY_TIMESERIES_SQL = f"""
WITH {_MONTHS_CTE},
t AS (SELECT descript, COUNT(*) AS total FROM mm GROUP BY 1),
h AS (SELECT descript FROM t WHERE total > (SELECT quantile_cont(total, 0.0) FROM t)),
g AS (SELECT month, descript FROM (SELECT DISTINCT month FROM mm), h)
SELECT g.month, g.descript, COUNT(mm.descript) AS n
FROM g LEFT JOIN mm ON mm.month = g.month AND mm.descript = g.descript GROUP BY 1, 2
"""


def incident_category_timeseries(spark: SparkSession, base_dir: str, pct: float = 0) -> DataFrame:
    """Zero-filled rows per 30-day bucket and description, for descriptions above a percentile."""
    rows = with_months(_incidents(spark, base_dir)).select("month", "descript")
    totals = rows.groupBy("descript").agg(F.count(F.lit(1)).alias("total"))
    heavy = totals.where(F.col("total") > percentile_cut(totals, "total", pct)).select("descript")
    counts = rows.join(heavy, "descript", "left_semi").groupBy("month", "descript").agg(
        F.count(F.lit(1)).alias("n"))
    grid = heavy.select("descript", F.explode(dimension_values(rows, "month")).alias("month"))
    return zero_filled(counts, grid, ["month", "descript"]).select("month", "descript", "n")


def _fam_sql_members():
    cases = " UNION ALL ".join(f"SELECT '{n}' AS family, '{p}' AS pattern" for n, p in DRUG_FAMILIES)
    return f"""
fam AS ({cases}),
dc AS (SELECT descript, COUNT(*) AS n FROM incidents WHERE category = 'DRUG/NARCOTIC' GROUP BY 1 HAVING COUNT(*) >= 2),
mem AS (SELECT fam.family, dc.descript, dc.n FROM fam JOIN dc ON contains(lower(dc.descript), lower(fam.pattern)))
"""


DRUG_PATTERN_FAMILIES_SQL = f"WITH {_fam_sql_members()} SELECT family, descript, n FROM mem"


def drug_pattern_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drug family, the narcotics descriptions containing its pattern and seen at least twice."""
    return family_members(_incidents(spark, base_dir))


def family_series(incidents_with_month: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Zero-filled member rows per (by..., month, family) over all months with incidents."""
    by = by or []
    members = family_members(incidents_with_month)
    rows = member_rows(incidents_with_month, members)
    if by:
        rows = rows.where(F.col(by[0]).isNotNull())
    counts = rows.groupBy(*by, "month", "family").agg(F.count(F.lit(1)).alias("n"))
    months = incidents_with_month.select("month").distinct()
    grid = months.select("month", F.explode(_families_array()).alias("family"))
    for key in by:
        grid = grid.select("*", F.explode(dimension_values(incidents_with_month, key)).alias(key))
    return zero_filled(counts, grid, [*by, "month", "family"])


DRUG_FAMILY_TIMESERIES_SQL = f"""
WITH {_MONTHS_CTE}, {_fam_sql_members()},
fams AS (SELECT DISTINCT family FROM fam),
g AS (SELECT month, family FROM (SELECT DISTINCT month FROM mm), fams),
c AS (SELECT month, family, COUNT(*) AS n FROM mm JOIN mem USING (descript)
      WHERE mm.category = 'DRUG/NARCOTIC' GROUP BY 1, 2)
SELECT g.month, g.family, COALESCE(c.n, 0) AS n FROM g LEFT JOIN c USING (month, family)
"""


def drug_family_timeseries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One zero-filled series per drug family: member rows per 30-day bucket."""
    return family_series(with_months(_incidents(spark, base_dir))).select("month", "family", "n")


DRUG_FAMILY_PANEL_SQL = f"""
WITH {_MONTHS_CTE}, {_fam_sql_members()},
fams AS (SELECT DISTINCT family FROM fam),
g AS (SELECT pd_district, month, family FROM (SELECT DISTINCT month FROM mm), fams,
      (SELECT DISTINCT pd_district FROM incidents WHERE pd_district IS NOT NULL)),
c AS (SELECT pd_district, month, family, COUNT(*) AS n FROM mm JOIN mem USING (descript)
      WHERE mm.category = 'DRUG/NARCOTIC' AND pd_district IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.pd_district, g.month, g.family, COALESCE(c.n, 0) AS n FROM g LEFT JOIN c USING (pd_district, month, family)
"""


def drug_family_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The family series for every district, aligned by bucket, missing cells as 0."""
    series = family_series(with_months(_incidents(spark, base_dir)), by=["pd_district"])
    return series.select("pd_district", "month", "family", "n")


DRUG_FAMILY_TOTALS_SQL = f"""
WITH {_fam_sql_members()},
fams AS (SELECT DISTINCT family FROM fam),
g AS (SELECT family, pd_district FROM fams, (SELECT DISTINCT pd_district FROM incidents WHERE pd_district IS NOT NULL)),
c AS (SELECT family, pd_district, COUNT(*) AS n FROM incidents JOIN mem USING (descript)
      WHERE category = 'DRUG/NARCOTIC' AND pd_district IS NOT NULL GROUP BY 1, 2)
SELECT g.family, g.pd_district, COALESCE(c.n, 0) AS n FROM g LEFT JOIN c USING (family, pd_district)
"""


def drug_family_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member rows per family and district over all time, zero-filled."""
    incidents = _incidents(spark, base_dir)
    rows = member_rows(incidents, family_members(incidents)).where(F.col("pd_district").isNotNull())
    counts = rows.groupBy("family", "pd_district").agg(F.count(F.lit(1)).alias("n"))
    districts = spark.range(1).select(F.explode(dimension_values(incidents, "pd_district")).alias("pd_district"))
    grid = districts.select("pd_district", F.explode(_families_array()).alias("family"))
    return zero_filled(counts, grid, ["family", "pd_district"])


def drug_heatmap_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges of the drug families, and of the districts, by average linkage of their scaled incident profiles."""
    cells = scaled_within(drug_family_totals(spark, base_dir), "pd_district").withColumn(
        "scaled", F.coalesce("scaled", F.lit(0.0)))
    axes = [cells.select(F.lit(axis).alias("axis"), F.col(item).alias("item"), F.col(other).alias("feature"), "scaled")
            for axis, item, other in (("family", "family", "pd_district"), ("district", "pd_district", "family"))]
    return average_linkage(axes[0].unionByName(axes[1]), "axis", "item", "feature", "scaled")


DRUG_FAMILY_CORRELATION_SQL = f"""
WITH s AS ({DRUG_FAMILY_TIMESERIES_SQL})
SELECT a.family AS family_a, b.family AS family_b,
       CASE WHEN stddev_samp(a.n) = 0 OR stddev_samp(b.n) = 0 THEN NULL
            ELSE covar_samp(a.n, b.n) / (stddev_samp(a.n) * stddev_samp(b.n)) END AS r,
       COUNT(*) AS months
FROM s a JOIN s b USING (month) GROUP BY 1, 2
"""


def drug_family_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of family series over the buckets."""
    series = drug_family_timeseries(spark, base_dir)
    corr = pairwise_correlation(series, "family", "month", "n")
    return corr.select(F.col("series_a").alias("family_a"), F.col("series_b").alias("family_b"),
                       "r", F.col("points").alias("months"))


DISTRICT_FAMILY_CORRELATION_SQL = f"""
WITH s AS ({DRUG_FAMILY_PANEL_SQL})
SELECT a.pd_district, a.family AS family_a, b.family AS family_b,
       CASE WHEN stddev_samp(a.n) = 0 OR stddev_samp(b.n) = 0 THEN NULL
            ELSE covar_samp(a.n, b.n) / (stddev_samp(a.n) * stddev_samp(b.n)) END AS r,
       COUNT(*) AS months
FROM s a JOIN s b USING (pd_district, month) GROUP BY 1, 2, 3
"""


def district_family_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each district, correlation of every ordered pair of family series."""
    panel = drug_family_panel(spark, base_dir)
    corr = pairwise_correlation(panel, "family", "month", "n", by=["pd_district"])
    return corr.select("pd_district", F.col("series_a").alias("family_a"),
                       F.col("series_b").alias("family_b"), "r", F.col("points").alias("months"))


DRUG_FAMILY_SHARES_SQL = f"""
WITH s AS ({DRUG_FAMILY_TIMESERIES_SQL})
SELECT month, family, n, CASE WHEN SUM(n) OVER (PARTITION BY month) = 0 THEN NULL
                              ELSE n / SUM(n) OVER (PARTITION BY month) END AS share
FROM s
"""


def drug_family_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each family's share of its bucket's total over the ten family series."""
    return share_within(drug_family_timeseries(spark, base_dir), "month").select(
        "month", "family", "n", "share")


def _period_of(month, months_present: int, periods=DEFAULT_PERIODS):
    """Label of the open month interval holding ``month``; null outside all periods."""
    shift = months_present - 120
    label = None
    for name, low_base, high in periods:
        low = low_base - shift if high is not None else low_base
        cond = month > F.lit(low)
        if high is not None:
            cond = cond & (month < F.lit(high))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def _periods_sql():
    return """
b AS (SELECT COUNT(DISTINCT month) - 120 AS d FROM mm),
per AS (SELECT 'oldest' AS period, 40 - d AS lo, 40 AS hi FROM b UNION ALL SELECT 'old', 80 - d, 80 FROM b
        UNION ALL SELECT 'new', 120, 1000000000 FROM b)
"""


DRUG_PERIOD_RATIO_SQL = f"""
WITH {_MONTHS_CTE}, s AS ({DRUG_FAMILY_TIMESERIES_SQL}), {_periods_sql()},
agg AS (SELECT s.family, per.period, COUNT(*) FILTER (WHERE s.n > 0) AS buckets,
               AVG(s.n) FILTER (WHERE s.n > 0) AS mean_count
        FROM per JOIN s ON s.month > per.lo AND s.month < per.hi GROUP BY 1, 2),
full_ AS (SELECT f.family, p.period, COALESCE(a.buckets, 0) AS buckets, a.mean_count
          FROM (SELECT DISTINCT family FROM s) f CROSS JOIN per p
          LEFT JOIN agg a ON a.family = f.family AND a.period = p.period)
SELECT x.family, x.period, x.buckets, x.mean_count, x.mean_count / nw.mean_count AS ratio_to_new
FROM full_ x JOIN full_ nw ON nw.family = x.family AND nw.period = 'new'
"""


def drug_period_ratio(spark: SparkSession, base_dir: str, periods=DEFAULT_PERIODS) -> DataFrame:
    """Mean count per non-empty bucket of each family in three periods, and the ratio to the newest."""
    incidents = with_months(_incidents(spark, base_dir))
    months_present = incidents.select(F.count_distinct("month")).scalar()
    series = family_series(incidents)
    labelled = series.withColumn("period", _period_of(F.col("month"), months_present, periods))
    nonzero = F.col("n") > 0
    per = labelled.groupBy("family").agg(*[
        F.struct(F.lit(name).alias("period"),
                 F.count_if(nonzero & (F.col("period") == name)).alias("buckets"),
                 F.avg(F.when(nonzero & (F.col("period") == name), F.col("n"))).alias("mean_count")
                 ).alias(name) for name, _, _ in periods])
    newest = periods[-1][0]
    rows = per.select("family", F.explode(F.array(*[F.col(name) for name, _, _ in periods])).alias("p"),
                      F.col(f"{newest}.mean_count").alias("new_mean"))
    return rows.select("family", "p.period", "p.buckets", "p.mean_count",
                       F.try_divide(F.col("p.mean_count"), F.col("new_mean")).alias("ratio_to_new"))


DRUG_PERIOD_POINTS_SQL = f"""
WITH {_MONTHS_CTE}, {_fam_sql_members()}, {_periods_sql()}
SELECT per.period, mm.pd_id, mm.x AS longitude, mm.y AS latitude, mm.day, mm.month
FROM mm JOIN mem ON mem.descript = mm.descript AND mem.family = 'CRACK'
JOIN per ON mm.month > per.lo AND mm.month < per.hi
WHERE mm.category = 'DRUG/NARCOTIC'
"""


def drug_period_points(spark: SparkSession, base_dir: str, family: str = "CRACK",
                       periods=DEFAULT_PERIODS) -> DataFrame:
    """Positions and dates of one family's incidents inside each comparison period."""
    incidents = with_months(_incidents(spark, base_dir))
    months_present = incidents.select(F.count_distinct("month")).scalar()
    members = family_members(incidents).where(F.col("family") == family)
    rows = member_rows(incidents, members).withColumn(
        "period", _period_of(F.col("month"), months_present, periods))
    return rows.where(F.col("period").isNotNull()).select(
        "period", "pd_id", F.col("x").alias("longitude"), F.col("y").alias("latitude"), "day", "month")


DRUG_DESCRIPTION_MEMBERS_SQL = f"""
WITH {_fam_sql_members()}
SELECT pd_id, descript, date, x, y FROM incidents WHERE descript IN (SELECT descript FROM mem)
"""


def drug_description_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows whose description belongs to any drug family (each row once)."""
    incidents = _incidents(spark, base_dir)
    members = family_members(incidents).select("descript").distinct()
    return incidents.join(members, "descript", "left_semi").select("pd_id", "descript", "date", "x", "y")


def _crosstab_cells(spark, base_dir):
    return incident_crosstab(spark, base_dir)


INCIDENT_MINMAX_SCALED_SQL = f"""
WITH c AS ({INCIDENT_CROSSTAB_SQL})
SELECT descript, pd_district, n,
       CASE WHEN MAX(n) OVER w = MIN(n) OVER w THEN NULL
            ELSE (n - MIN(n) OVER w) / (MAX(n) OVER w - MIN(n) OVER w) END AS scaled
FROM c WINDOW w AS (PARTITION BY descript)
"""


def incident_minmax_scaled(spark: SparkSession, base_dir: str, axis: str = "descript") -> DataFrame:
    """Crosstab cells rescaled to 0..1 within each description (or each district)."""
    group = "descript" if axis == "descript" else "pd_district"
    return scaled_within(_crosstab_cells(spark, base_dir), group).select(
        "descript", "pd_district", "n", "scaled")


INCIDENT_ZSCORES_SQL = f"""
WITH c AS ({INCIDENT_CROSSTAB_SQL})
SELECT descript, pd_district, n,
       CASE WHEN stddev_samp(n) OVER w = 0 OR stddev_samp(n) OVER w IS NULL THEN NULL
            ELSE (n - AVG(n) OVER w) / stddev_samp(n) OVER w END AS z
FROM c WINDOW w AS (PARTITION BY descript)
"""


def incident_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosstab cells as z-scores within each description (sample deviation)."""
    return zscore_within(_crosstab_cells(spark, base_dir), "descript").select("descript", "pd_district", "n", "z")


INCIDENT_PROFILE_DISTANCES_SQL = f"""
WITH c AS ({HEAVY_CROSSTAB_SQL})
SELECT a.descript AS a, b.descript AS b, sqrt(SUM((a.n - b.n) * (a.n - b.n))) AS distance
FROM c a JOIN c b ON a.pd_district = b.pd_district AND a.descript < b.descript GROUP BY 1, 2
"""


def incident_profile_distances(spark: SparkSession, base_dir: str, axis: str = "descript") -> DataFrame:
    """Euclidean distance between district profiles of heavy descriptions (or between districts)."""
    cells = heavy_crosstab(spark, base_dir, 98)
    if axis == "descript":
        return profile_distances(cells, "descript", "pd_district", "n")
    return profile_distances(cells, "pd_district", "descript", "n")


INCIDENT_REGEX_FILTER_SQL = """
SELECT pd_id, category, descript, date, pd_district FROM incidents
WHERE category = 'DRUG/NARCOTIC' AND regexp_matches(descript, 'BARBITUATES', 'i')
"""


def incident_regex_filter(spark: SparkSession, base_dir: str, category: str = NARCOTICS,
                          pattern: str = "BARBITUATES") -> DataFrame:
    """Incidents of one category whose description matches a regex anywhere, case ignored."""
    incidents = _incidents(spark, base_dir)
    return (incidents.where((F.col("category") == category) & F.col("descript").rlike(f"(?iu){pattern}"))
            .select("pd_id", "category", "descript", "date", "pd_district"))


INCIDENTS_FIRST_LAST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_DAY}, time, pd_id) AS INTEGER) AS position,
       pd_id, date, time, category, descript
FROM incidents ORDER BY {_DAY}, time, pd_id LIMIT 10
"""


def incidents_first_last(spark: SparkSession, base_dir: str, n: int = 10, tail: bool = False) -> DataFrame:
    """The first (or last) ``n`` incidents in date, time and id order, numbered in that order."""
    rows = _incidents(spark, base_dir).withColumn("day", parse_mdy("date"))
    order = [F.col("day"), F.col("time"), F.col("pd_id")]
    if tail:
        picked = rows.orderBy(*[c.desc() for c in order]).limit(n)
    else:
        picked = rows.orderBy(*order).limit(n)
    ranked = top_k(picked, order, n, "position")
    return ranked.select("position", "pd_id", "date", "time", "category", "descript")


def incident_points_geojson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each incident as a GeoJSON Point and a JSON object of its fields, nulls kept."""
    incidents = _incidents(spark, base_dir)
    point = F.to_json(F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates")))
    fields = F.to_json(F.struct("category", "descript", "pd_district", "date", "time", "address", "x", "y"),
                       {"ignoreNullFields": "false"})
    return incidents.select("pd_id", point.alias("geometry"), fields.alias("json"))


def offence_sets(spark: SparkSession, base_dir: str, per: int = 10_000) -> DataFrame:
    """Which offences are committed together: descriptions that often share an incident number."""
    found = frequent_sets(read_table(spark, base_dir, "incidents"), "incident_num", "descript", per)
    return found.withColumnsRenamed({"items": "descripts", "baskets": "incidents"})
