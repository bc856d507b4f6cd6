"""Hand-worked cases for the semantics that are easy to get wrong.

Every row here is built by the test; ids and times are arbitrary.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortlift.operators import attribution as attr
from cohortlift.operators.clustering import centre_distances, nearest_label
from cohortlift.operators.features import customer_features
from cohortlift.operators.scaling import minmax_bounds, minmax_scale
from cohortlift.sources.scans import roster_pairs

RIDES = "customer_request_id bigint, created_date timestamp_ntz, status string, ride bigint"


def ts(day, hour=0):
    return datetime(2024, 1, day, hour)


def test_features_of_three_customers(spark):
    rows = [
        (1, ts(1), "DELIVERED", 1),
        (1, ts(1), "DELIVERED", 1),
        (1, ts(3), "CANCELLED", 0),
        (1, ts(7), "DELIVERED", 1),
        (2, ts(10), "DELIVERED", 1),
        (3, ts(4, 23), "PENDING", 0),
        (3, ts(5, 1), None, 0),
    ]
    got = {r.customer_request_id: r for r in customer_features(spark.createDataFrame(rows, RIDES)).collect()}
    assert (got[1].recency, got[1].period_days, got[1].delivered_orders) == (3, 7, 3)
    assert got[1].avg_delivered_daily == pytest.approx(3 / 7)
    assert got[1].variance_delivered_daily == pytest.approx(1.0)
    assert got[1].avg_time_between_delivered == pytest.approx(3.5)
    assert got[1].avg_requests_daily == pytest.approx(4 / 7)
    assert (got[2].recency, got[2].period_days, got[2].delivered_orders) == (0, 1, 1)
    assert got[2].variance_delivered_daily == 0.0 and got[2].avg_time_between_delivered == 1.0
    # 23:00 to 01:00 is no whole day, and the latest row overall is the 10th.
    assert (got[3].recency, got[3].period_days, got[3].delivered_orders) == (4, 1, 0)
    assert got[3].request_days == 2 and got[3].avg_requests_daily == 0.0


def test_dirty_status_is_not_delivered(spark):
    rows = [(1, ts(1), "delivered", 1), (1, ts(1), "DELIVERED ", 1), (1, ts(1), "DELIVERED​", 1), (1, ts(2), "DELIVERED", 1)]
    got = customer_features(spark.createDataFrame(rows, RIDES)).collect()[0]
    assert got.delivered_orders == 1 and got.total_requests == 1


def test_nearest_centre_scaled_ties_and_no_clipping(spark):
    profiles = spark.createDataFrame([(0, 0.0, 0.0), (1, 10.0, 1.0)], "cluster int, x double, y double")
    points = spark.createDataFrame([(1, 6.0, 0.0), (2, 5.0, 0.5), (3, 30.0, 0.0)], "customer_request_id long, x double, y double")
    bounds = minmax_bounds(profiles, ("x", "y"))
    scaled_p = minmax_scale(profiles, bounds, ("x", "y"), keep=("cluster",)).collect()
    centres = [(r.cluster, [r.s_x, r.s_y]) for r in scaled_p]
    scaled = minmax_scale(points, bounds, ("x", "y"))
    got = {r.customer_request_id: r.c for r in scaled.select("customer_request_id", nearest_label(["s_x", "s_y"], centres).alias("c")).collect()}
    assert got == {1: 0, 2: 0, 3: 1}
    ranks = centre_distances(scaled, ["s_x", "s_y"], centres).filter("customer_request_id = 2").orderBy("rank_no").collect()
    assert [r.cluster for r in ranks] == [0, 1] and ranks[0].distance == ranks[1].distance
    assert scaled.filter("customer_request_id = 3").collect()[0].s_x == pytest.approx(3.0)


def test_lift_split_rounding_and_missing_baselines(spark):
    daily = spark.createDataFrame(
        [
            (date(2024, 1, 2), 1, 0, 5, 5, date(2024, 1, 1)),
            (date(2024, 1, 2), 2, 1, 5, 5, date(2024, 1, 1)),
            (date(2024, 1, 2), 3, 2, 1, 1, date(2024, 1, 1)),
            (date(2024, 1, 2), 4, 3, 3, 3, date(2024, 1, 1)),
            (date(2024, 1, 3), 5, 0, 3, 3, date(2024, 1, 1)),
            (date(2024, 1, 2), 6, 0, 4, 4, date(2024, 1, 5)),
        ],
        "created_date date, customer_request_id long, assigned_cluster int, rides long, requests long, joining_date date",
    )
    baseline = spark.createDataFrame(
        [(date(2024, 1, 2), 0, 2.5), (date(2024, 1, 2), 1, 3.5), (date(2024, 1, 2), 2, 2.0)],
        "created_date date, cluster int, avg double",
    ).select("created_date", "cluster", F.col("avg").alias("avg_rides_per_customer"), F.col("avg").alias("avg_requests_per_customer"))
    got = {r.customer_request_id: r for r in attr.split_lift(daily, baseline).collect()}
    assert 5 not in got  # a day with no baseline at all is dropped
    assert (got[1].avg_rides_per_customer, got[1].incremental_rides, got[1].organic_rides) == (2, 3, 2)
    assert (got[2].avg_rides_per_customer, got[2].incremental_rides, got[2].organic_rides) == (4, 1, 4)
    assert (got[3].incremental_rides, got[3].organic_rides) == (0, 1)
    assert got[4].avg_rides_per_customer is None and got[4].incremental_rides is None and got[4].organic_rides is None
    assert (got[6].incremental_rides, got[6].organic_rides) == (0, 4)  # before joining: all organic


def test_roster_fan_out_and_ride_at_joining_time(spark):
    roster = spark.createDataFrame(
        [(1, datetime(2024, 1, 5)), (1, datetime(2024, 1, 10)), (1, datetime(2024, 1, 10)), (2, datetime(2024, 1, 3, 8)), (3, None)],
        "customer_id long, joining_date timestamp_ntz",
    )
    rides = spark.createDataFrame(
        [(1, datetime(2024, 1, 12), "DELIVERED", 1), (2, datetime(2024, 1, 3, 8), "DELIVERED", 1), (3, datetime(2024, 1, 4), "DELIVERED", 1)],
        RIDES,
    )
    copies = attr.target_copies(rides, roster_pairs(roster))
    assert attr.pre_join(copies).count() == 0
    post = attr.post_join(copies)
    assignments = spark.createDataFrame([], "customer_request_id long, assigned_cluster int")
    daily = attr.target_daily_totals(post, assignments).collect()
    assert len(daily) == 1
    row = daily[0]
    assert (row.customer_request_id, row.rides, row.joining_date, row.assigned_cluster) == (1, 2, date(2024, 1, 10), 0)


def test_null_ride_counts_nothing_and_cancel_adds_a_request(spark):
    rows = [(1, ts(2), "CANCELLED", 0), (1, ts(2), "CANCELLED", None), (1, ts(2), "DELIVERED", 1), (1, ts(2), None, 2)]
    got = attr.customer_day_totals(spark.createDataFrame(rows, RIDES)).collect()[0]
    assert (got.rides, got.requests) == (3, 4)
