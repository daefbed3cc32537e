"""Candidate staff rosters scored against hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.operators import workforce
from brisa.operators.relational import top_k
from brisa.sources.tables import read_table

_HOURS_CTE = """
h AS (SELECT range AS hour FROM range(24)), d AS (SELECT range AS day FROM range(5)),
need AS (SELECT hour, CASE WHEN hour <= 5 THEN 0 WHEN hour <= 8 THEN 4 WHEN hour <= 11 THEN 2 WHEN hour <= 13 THEN 6
                           WHEN hour <= 16 THEN 2 WHEN hour <= 19 THEN 6 ELSE 2 END AS need FROM h),
cov AS (SELECT p.plan_id, CAST(d.day AS INTEGER) AS day, CAST(h.hour AS INTEGER) AS hour,
               (SELECT COUNT(*) FROM shifts s WHERE s.plan_id = p.plan_id AND s.day = d.day
                  AND s.start <= h.hour AND h.hour < s.start + s.duration) AS staff
        FROM (SELECT DISTINCT plan_id FROM shifts) p, d, h)
"""

SHIFT_COVERAGE_SQL = f"WITH {_HOURS_CTE} SELECT plan_id, day, hour, staff FROM cov"

STAFFING_COST_SQL = f"""
WITH {_HOURS_CTE}
SELECT plan_id, CAST(SUM(greatest(staff - need, 0)) AS BIGINT) AS over,
       CAST(SUM(greatest(need - staff, 0)) AS BIGINT) AS under,
       CAST(SUM(greatest(staff - need, 0)) + SUM(greatest(need - staff, 0)) AS DOUBLE) AS cost
FROM cov JOIN need USING (hour) GROUP BY plan_id
"""

FEASIBLE_PLANS_SQL = """
SELECT plan_id, MAX(duration) <= 10 AS feasible, MAX(duration) AS longest FROM shifts GROUP BY plan_id
"""

BEST_PLANS_SQL = f"""
WITH c AS ({STAFFING_COST_SQL}), f AS ({FEASIBLE_PLANS_SQL}),
k AS (SELECT c.plan_id, c.cost FROM c JOIN f USING (plan_id) WHERE f.feasible ORDER BY cost, plan_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY cost, plan_id) AS INTEGER) AS rank, plan_id, cost,
       MIN(cost) OVER () AS best_cost, MAX(cost) OVER () AS worst_cost FROM k
"""


def _shifts(spark, base_dir):
    return read_table(spark, base_dir, "shifts")


def shift_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff present per roster plan, day and hour."""
    return workforce.shift_coverage(_shifts(spark, base_dir)).select("plan_id", "day", "hour", "staff")


def staffing_cost(spark: SparkSession, base_dir: str, over_weight: float = 1.0,
                  under_weight: float = 1.0) -> DataFrame:
    """Over- and under-staffed hours of each plan against the hourly demand, and their cost."""
    coverage = workforce.shift_coverage(_shifts(spark, base_dir))
    return workforce.staffing_cost(coverage, over_weight, under_weight)


def feasible_plans(spark: SparkSession, base_dir: str, max_hours: int = 10) -> DataFrame:
    """Every plan with its longest shift and whether no shift exceeds ``max_hours``."""
    return workforce.plan_feasibility(_shifts(spark, base_dir), max_hours)


def best_plans(spark: SparkSession, base_dir: str, n: int = 100, max_hours: int = 10) -> DataFrame:
    """The ``n`` cheapest feasible plans, with the best and worst cost among them."""
    shifts = _shifts(spark, base_dir)
    cost = workforce.staffing_cost(workforce.shift_coverage(shifts))
    ok = workforce.plan_feasibility(shifts, max_hours).where("feasible").select("plan_id")
    ranked = top_k(cost.join(ok, "plan_id", "left_semi"), [F.col("cost").asc(), F.col("plan_id").asc()], n)
    everything = Window.partitionBy()
    return ranked.select("rank", "plan_id", "cost", F.min("cost").over(everything).alias("best_cost"),
                         F.max("cost").over(everything).alias("worst_cost"))


def roster_search(spark: SparkSession, base_dir: str, max_hours: int = 10) -> DataFrame:
    """A roster bred from the shifts of all feasible plans, with its cost and that of the cheapest plan."""
    shifts = _shifts(spark, base_dir).dropna(subset=["plan_id", "day", "employee_id", "start", "duration"])
    feasible = workforce.plan_feasibility(shifts, max_hours).where("feasible").select("plan_id")
    first = shifts.join(feasible, "plan_id", "left_semi")
    roster = workforce.breed_roster(first).checkpoint()
    cost = workforce.staffing_cost(workforce.shift_coverage(roster.withColumn("plan_id", F.lit(0))))
    first_cost = workforce.staffing_cost(workforce.shift_coverage(first)).agg(F.min("cost").alias("first_cost"))
    return roster.crossJoin(F.broadcast(cost.select("cost"))).crossJoin(F.broadcast(first_cost))      # one row each
