"""Physical plans: pruned, pushed-down scans and no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from cohortlift.plans import jobs, pipeline
from cohortlift.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.population_features(spark, f"{data_root}/sf0.01"))
    pushed = [line for line in plan.split("PushedFilters: [")[1:]]
    assert pushed and all("GreaterThanOrEqual(created_date" in p and "LessThan(created_date" in p for p in pushed)
    assert "fare_amount" not in plan and "service_type" not in plan


@pytest.mark.parametrize(
    "name",
    ["attribute_lift", "cluster_daily_baseline", "assign_targets", "lift_by_list", "ride_feed_parse", "daily_ride_volume"],
)
def test_no_python_udf(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["target_ride_periods", "pre_post_daily_rates", "target_daily_activity_grain"])
def test_single_rides_are_not_gathered_by_customer_alone(spark, data_root, name):
    """With every join shuffled, a busy customer's rides reach the roster in several slices."""
    tables = Tables(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        if name == "target_daily_activity_grain":
            df = pipeline.target_grain(tables.rides(), tables.roster())
        else:
            df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert sum("_slice" in keys for keys in dealt) == 2
    # What is shuffled after that join is partly summed, under keys without the slice.
    summed = plan[: plan.index("_slice")]
    assert "partial_" in summed and "hashpartitioning(customer_request_id" in summed
