"""Plan shapes: filters reach the scans, no Cartesian products, no row-at-a-time Python."""

import pytest

from brisa.plans import airports, geo, incidents, rosters


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(airports.large_airports_by_country(spark, sf001))
    assert "EqualTo(type,large_airport)" in plan
    assert "ReadSchema: struct<type:string,iso_country:string>" in plan


@pytest.mark.parametrize("job", [airports.large_airports_by_country, incidents.incident_crosstab,
                                 incidents.drug_family_panel, incidents.heavy_crosstab,
                                 
                                 rosters.staffing_cost, geo.incident_neighbourhood_join])
def test_no_cartesian_product_or_python_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_polygon_join_is_a_hash_join_on_cells(spark, sf001):
    plan = _plan(geo.incident_neighbourhood_join(spark, sf001))
    assert "BroadcastHashJoin" in plan and "cx" in plan
