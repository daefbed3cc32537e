import os

import pytest

from brisa.plans import profiles as plan
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["profile_age_range", "profile_sex_shares", "profile_age_summary",
                                  "profile_age_by_sex", "profile_age_histogram",
                                  "profile_male_share_by_age", "profile_basic_columns"])
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(plan, name)(spark, sf001), sf001, getattr(plan, name.upper() + "_SQL"))


def test_outlier_removal_replaces_table(spark, sf001, scratch):
    out = os.path.join(scratch, "profiles_clean")
    kept = plan.profile_outlier_removal(spark, sf001, output=out)
    total = spark.read.parquet(os.path.join(sf001, "profiles.parquet"))
    removed = plan.profile_age_range(spark, sf001)
    kept_rows = kept.count()
    assert kept_rows == total.count() - removed.count()
    assert set(kept.columns) == set(total.columns)
    again = plan.profile_outlier_removal(spark, sf001, output=out)
    assert again.count() == kept_rows
    with pytest.raises(ValueError):
        plan.profile_outlier_removal(spark, sf001, output=os.path.join(sf001, "profiles.parquet"))


def test_csv_export_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "csv")
    back = plan.profile_export_csv(spark, sf001, output=out)
    source = spark.read.parquet(os.path.join(sf001, "profiles.parquet"))
    source = source.drop(*[c for c in source.columns if "essay" in c])
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    with open(os.path.join(out, sorted(p for p in os.listdir(out) if p.startswith("part-"))[0])) as fh:
        assert not fh.readline().startswith("profile_id")
    with pytest.raises(Exception):
        plan.profile_export_csv(spark, sf001, output=out)


def test_json_export_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "json")
    back = plan.profile_export_json(spark, sf001, output=out)
    source = spark.read.parquet(os.path.join(sf001, "profiles.parquet")).select(*back.columns)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        plan.profile_export_json(spark, sf001, output=out)


def test_odd_rows(spark, odd_dir):
    assert plan.profile_sex_shares(spark, odd_dir).count() >= 1
    assert plan.profile_age_summary(spark, odd_dir).count() == 1
