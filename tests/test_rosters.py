import pytest
from pyspark.sql import functions as F

from brisa.operators import workforce
from brisa.plans import rosters as plan
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["shift_coverage", "staffing_cost", "feasible_plans", "best_plans"])
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(plan, name)(spark, sf001), sf001, getattr(plan, name.upper() + "_SQL"))


def test_known_answer_all_start_at_zero(spark):
    rows = [(1, d, e, 0, 10) for d in range(5) for e in range(11)]
    shifts = spark.createDataFrame(rows, "plan_id long, day int, employee_id int, start int, duration int")
    cost = workforce.staffing_cost(workforce.shift_coverage(shifts)).first()
    assert (cost.over, cost.under, cost.cost) == (480, 240, 720.0)


def test_zero_length_and_past_midnight(spark):
    rows = [(1, 0, 0, 5, 0), (1, 0, 1, 22, 5), (1, 0, 2, 23, 1)]
    shifts = spark.createDataFrame(rows, "plan_id long, day int, employee_id int, start int, duration int")
    cov = {(r.day, r.hour): r.staff for r in workforce.shift_coverage(shifts).collect()}
    assert len(cov) == 5 * 24
    assert cov[(0, 5)] == 0 and cov[(0, 22)] == 1 and cov[(0, 23)] == 2 and cov[(1, 0)] == 0
    feas = workforce.plan_feasibility(spark.createDataFrame(
        [(1, 0, 0, 0, 10), (2, 0, 0, 0, 11)], "plan_id long, day int, employee_id int, start int, duration int"))
    assert {r.plan_id: r.feasible for r in feas.collect()} == {1: True, 2: False}


def test_bred_roster_is_cheap_and_cannot_be_bettered(spark, sf001):
    rows = plan.roster_search(spark, sf001).collect()
    shifts = plan.read_table(spark, sf001, "shifts").collect()
    longest = {}
    for s in shifts:
        longest[s.plan_id] = max(longest.get(s.plan_id, 0), s.duration)
    first = [s for s in shifts if longest[s.plan_id] <= 10]
    need = [0] * 6 + [4] * 3 + [2] * 3 + [6] * 2 + [2] * 3 + [6] * 3 + [2] * 4

    def cost(roster):
        return sum(abs(sum(s <= hour < s + d for (at, _), (s, d) in roster.items() if at == day) - need[hour])
                   for day in range(5) for hour in range(24))

    roster = {(r.day, r.employee_id): (r.start, r.duration) for r in rows}
    assert set(roster) == {(s.day, s.employee_id) for s in first} and len(rows) == len(roster)
    least = cost(roster)
    assert {r.cost for r in rows} == {least}
    assert {r.first_cost for r in rows} == {min(
        cost({(s.day, s.employee_id): (s.start, s.duration) for s in first if s.plan_id == p}) for p in {s.plan_id for s in first})}
    assert least <= rows[0].first_cost / 2
    for key in list(roster)[::5]:
        own = [s for s in first if (s.day, s.employee_id) == key]
        starts, durations = {s.start for s in own}, {s.duration for s in own}
        assert roster[key][0] in starts | set(range(10)) and roster[key][1] in durations
        for start in starts | set(range(10)):
            for duration in durations:
                assert cost(roster | {key: (start, duration)}) >= least


def test_no_feasible_plan_gives_no_roster(spark, scratch):
    spark.createDataFrame([(1, 0, 0, 5, 11)], "plan_id long, day int, employee_id int, start int, duration int").write.parquet(
        f"{scratch}/shifts.parquet")
    assert plan.roster_search(spark, scratch).count() == 0


def test_plans_of_one_file_are_covered_by_many_tasks(spark):
    rows = [(p, d, e, 8, 4) for p in range(50) for d in (0, 3, 4) for e in range(2)]
    shifts = spark.createDataFrame(rows, "plan_id long, day int, employee_id int, start int, duration int").coalesce(1)
    tasks = workforce.shift_coverage(shifts).withColumn("task", F.spark_partition_id()).groupBy("task").agg(
        F.count_distinct("plan_id").alias("plans"), F.count(F.lit(1)).alias("n")).collect()
    assert sum(t.n for t in tasks) == 50 * 5 * 24
    assert sum(t.plans for t in tasks) == 50 and max(t.plans for t in tasks) < 25


def test_costs_of_plans_of_one_file_are_summed_by_many_tasks(spark):
    rows = [(p, d, e, 0, 10) for p in range(50) for d in range(5) for e in range(11)]
    shifts = spark.createDataFrame(rows, "plan_id long, day int, employee_id int, start int, duration int").coalesce(1)
    costs = workforce.staffing_cost(workforce.shift_coverage(shifts)).withColumn("task", F.spark_partition_id()).collect()
    assert len(costs) == 50 and {c.cost for c in costs} == {720.0}
    assert len({c.task for c in costs}) > 2
