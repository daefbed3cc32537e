"""Roster scoring: hourly staff coverage, staffing cost against demand, feasibility."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 5
HOURS = 24

# Staff needed per hour of the day, the same on every day: (first hour, last hour, staff).
HOURLY_DEMAND = [(0, 5, 0), (6, 8, 4), (9, 11, 2), (12, 13, 6), (14, 16, 2), (17, 19, 6), (20, 23, 2)]


def demand_at(hour: Column, demand=HOURLY_DEMAND) -> Column:
    """Staff needed at ``hour`` as a CASE expression (no lookup join)."""
    need = None
    for first, last, staff in demand:
        cond = hour.between(first, last)
        need = F.when(cond, F.lit(staff)) if need is None else need.when(cond, F.lit(staff))
    return need.otherwise(F.lit(0))


def shift_coverage(shifts: DataFrame) -> DataFrame:
    """Staff present per (plan_id, day, hour), zero where nobody is.

    A shift covers hours start <= h < start + duration, cut at 24 (no wrap).
    The shifts are dealt by plan first, however few files they come from, so that
    a task holds only its own plans. There each day of a plan is one row with the
    staff of all its hours, and days without shifts are added; the rows for single
    hours are made last and never grouped.
    """
    parts = int(shifts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    present = [F.count_if((F.col("start") <= hour) & (F.col("start") + F.col("duration") > hour)) for hour in range(HOURS)]
    days = (shifts.select("plan_id", "day", "start", "duration").repartition(parts, "plan_id")
            .groupBy("plan_id", "day").agg(F.array(*present).alias("staff")))
    plans = days.groupBy("plan_id").agg(F.collect_list(F.struct("day", "staff")).alias("days"))
    nobody = F.array_repeat(F.lit(0).cast("bigint"), HOURS)
    idle = F.transform(F.array_except(F.sequence(F.lit(0), F.lit(DAYS - 1)), F.col("days.day")),
                       lambda day: F.struct(day.alias("day"), nobody.alias("staff")))
    full = plans.select("plan_id", F.explode(F.concat("days", idle)).alias("d"))
    hours = full.select("plan_id", "d.day", F.posexplode("d.staff").alias("hour", "staff"))
    return hours.where(F.coalesce(F.col("day").between(0, DAYS - 1), F.lit(False)) | (F.col("staff") > 0))


def staffing_cost(coverage: DataFrame, over_weight: float = 1.0, under_weight: float = 1.0,
                  demand=HOURLY_DEMAND) -> DataFrame:
    """Over- and under-staffed hours per plan and their weighted cost."""
    diff = F.col("staff") - demand_at(F.col("hour"), demand)
    per_plan = coverage.groupBy("plan_id").agg(
        F.sum(F.greatest(diff, F.lit(0))).cast("bigint").alias("over"),
        F.sum(F.greatest(-diff, F.lit(0))).cast("bigint").alias("under"))
    return per_plan.withColumn("cost", (F.lit(float(over_weight)) * F.col("over")
                                        + F.lit(float(under_weight)) * F.col("under")).cast("double"))


def plan_feasibility(shifts: DataFrame, max_hours: int = 10) -> DataFrame:
    """Per plan: the longest shift and whether none exceeds ``max_hours``."""
    longest = shifts.groupBy("plan_id").agg(F.max("duration").alias("longest"))
    return longest.select("plan_id", (F.col("longest") <= max_hours).alias("feasible"), "longest")


def breed_roster(shifts: DataFrame, free_starts: int = 10, attempts: int = 20) -> DataFrame:
    """One cheap roster (day, employee_id, start, duration) made of the shifts of many plans.

    An employee's start and duration of a day each come from any plan's shift of that
    employee on that day; a start may also be any of the first ``free_starts`` hours.
    Days don't affect each other's cost. On each, one shift after the other moves to
    its cheapest place until no single change helps, from several first rosters: that
    of the cheapest plan and random ones. The plans reach this search as sets of hours,
    whose size doesn't grow with their number.
    """
    cheapest = staffing_cost(shift_coverage(shifts)).orderBy("cost", "plan_id").limit(1).select("plan_id")
    model = (shifts.join(F.broadcast(cheapest), "plan_id").groupBy("day", "employee_id")
             .agg(F.min(F.struct("start", "duration")).alias("model")))
    free = F.array(*(F.lit(hour) for hour in range(free_starts)))
    choices = (shifts.groupBy("day", "employee_id")
               .agg(F.array_sort(F.array_union(F.collect_set("start"), free)).alias("starts"),
                    F.array_sort(F.collect_set("duration")).alias("durations"))
               .join(model, ["day", "employee_id"], "left")
               .select("day", "employee_id", "starts", "durations", F.col("model.start").alias("model_start"),
                       F.col("model.duration").alias("model_duration")))
    need = np.zeros(HOURS, np.int64)
    for first, last, staff in HOURLY_DEMAND:
        need[first: last + 1] = staff

    def search(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("employee_id")
        hours = np.arange(HOURS)
        options = [np.array([(s, d) for s in row.starts for d in row.durations]) for row in day.itertuples()]
        present = [((o[:, :1] <= hours) & (hours < o.sum(axis=1)[:, None])).astype(np.int64) for o in options]
        draw = np.random.default_rng(0)
        best, chosen = None, None
        for attempt in range(attempts):
            at = [int(draw.integers(len(o))) for o in options]
            if not attempt:
                for k, row in enumerate(day.itertuples()):
                    same = np.flatnonzero((options[k] == (row.model_start, row.model_duration)).all(axis=1))
                    at[k] = int(same[0]) if len(same) else at[k]
            staff = sum(p[i] for p, i in zip(present, at))
            cost, moved = int(np.abs(staff - need).sum()), True
            while moved:
                moved = False
                for k, p in enumerate(present):
                    costs = np.abs(staff - p[at[k]] + p - need).sum(axis=1)
                    if costs.min() < cost:
                        cost, new, moved = int(costs.min()), int(costs.argmin()), True
                        staff, at[k] = staff - p[at[k]] + p[new], new
            if best is None or cost < best:
                best, chosen = cost, list(at)
        shift = np.array([o[i] for o, i in zip(options, chosen)])
        return pd.DataFrame({"day": day["day"], "employee_id": day["employee_id"], "start": shift[:, 0], "duration": shift[:, 1]})

    return choices.groupBy("day").applyInPandas(search, "day int, employee_id int, start int, duration int")
