"""Input validation and empty inputs; every row here is built by the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cohortlift.functions.time import format_day, week_start
from cohortlift.operators.quality import daily_ride_volume
from cohortlift.plans import pipeline as P
from cohortlift.plans.config import DEFAULT_RUN
from cohortlift.sources.scans import union_extracts
from cohortlift.sources.tables import SchemaError

RIDES = "request_id long, customer_request_id long, created_date timestamp_ntz, status string, ride long"
ROSTER = "customer_id long, joining_date timestamp_ntz"


def test_union_keeps_duplicates_and_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, v string")
    b = spark.createDataFrame([("y", 2)], "v string, id long")
    assert sorted(union_extracts(a, b).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_day_formatting_and_week_start(spark):
    df = spark.createDataFrame([(datetime(2024, 6, 30, 23, 59),)], "t timestamp_ntz")
    row = df.select(format_day("t").alias("d"), week_start("t").alias("w")).collect()[0]
    assert row.d == "2024-06-30" and row.w == date(2024, 6, 24)


def test_target_totals_need_assigned_cluster(spark):
    rides = spark.createDataFrame([], RIDES)
    roster = spark.createDataFrame([], ROSTER)
    bad = spark.createDataFrame([(1, 0)], "customer_request_id long, cluster int")
    with pytest.raises(SchemaError):
        P.target_daily_activity(rides, roster, bad, DEFAULT_RUN)


def test_empty_snapshot_cannot_be_segmented(spark):
    with pytest.raises(ValueError):
        P.segment_population(spark.createDataFrame([], RIDES), DEFAULT_RUN)


def test_empty_roster_gives_empty_typed_target_tables(spark):
    rides = spark.createDataFrame([(1, 7, datetime(2024, 5, 1), "DELIVERED", 1)], RIDES)
    roster = spark.createDataFrame([], ROSTER)
    profiles = spark.createDataFrame(
        [(c, *[float(c)] * 12) for c in range(5)],
        "cluster int, " + ", ".join(f"{n} double" for n in P.PROFILE_COLUMNS),
    )
    assigned = P.assign_targets(rides, roster, profiles, DEFAULT_RUN)
    daily = P.target_daily_activity(rides, roster, assigned, DEFAULT_RUN)
    assert assigned.count() == 0 and daily.count() == 0
    assert dict(daily.dtypes)["assigned_cluster"] == "int" and dict(daily.dtypes)["joining_date"] == "date"


def test_daily_volume_is_dealt_over_more_tasks_as_rides_grow(spark):
    rides = spark.range(1000).selectExpr(
        "id AS request_id", "id % 7 AS customer_request_id", "TIMESTAMP_NTZ'2024-05-01 10:00:00' AS created_date",
        "'DELIVERED' AS status", "1L AS ride",
    )
    volume = daily_ride_volume(rides.union(rides.limit(10)), rows_per_task=100)
    assert "REPARTITION_BY_NUM" in volume._jdf.queryExecution().toString()
    assert [tuple(r)[1:] for r in volume.collect()] == [(1010, 1000, 7, 1010, 1010, 10)]
