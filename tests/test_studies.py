"""Matched controls, event study, segment counts and ride history on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cohortlift.operators.event_study import rides_around_joining
from cohortlift.operators.matched_controls import customer_rides, matched_lift
from cohortlift.operators.segment_count import fit_all, segment_count_scores
from cohortlift.plans import studies
from cohortlift.sources.scans import HISTORY_COLUMNS, ride_history

RIDES = "customer_request_id long, created_date timestamp_ntz, ride long"
ROSTER = "customer_id long, joining_date timestamp_ntz"


def test_matched_controls_equal_a_loop_over_customers_and_days(spark):
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    rides = [
        (rng.randrange(40), start + timedelta(hours=rng.randrange(24 * 170)), rng.choice([0, 1, 1, 2, None]))
        for _ in range(900)
    ]
    rides += rides[:50] + [(3, None, 1), (41, None, 1), (1, None, 1)]
    roster = [(c, start + timedelta(days=rng.randrange(90, 160), hours=5)) for c in [*range(12), 50, 3, 4]]
    roster += [(13, None)]
    last = date(2024, 5, 20)
    joined = {c: min(j.date() for x, j in roster if x == c and j) for c, j in roster if j}

    def ridden(customer: int, first: date, until: date) -> int:
        return sum(n or 0 for c, at, n in rides if c == customer and at and first <= at.date() <= until)

    def sums(customer: int, day: date) -> tuple[int, int]:
        one = timedelta(days=1)
        return ridden(customer, day - 56 * one, day - one), ridden(customer, day + one, day + 28 * one)

    people = {c for c, _, _ in rides}
    others = people - {c for c, _ in roster}
    want = defaultdict(list)
    for customer, day in joined.items():
        if customer in people and day <= last:
            prior, later = sums(customer, day)
            want[day, prior].append(later)
    days = customer_rides(spark.createDataFrame(rides, RIDES)).cache()
    got = {(r.joining_day, r.prior_rides): r for r in matched_lift(days, spark.createDataFrame(roster, ROSTER), last).collect()}
    assert got.keys() == want.keys()
    for (day, prior), later in want.items():
        row = got[day, prior]
        same = [after for before, after in (sums(c, day) for c in others) if before == prior]
        assert (row.targets, row.controls) == (len(later), len(same))
        assert row.target_rides == pytest.approx(np.mean(later))
        assert row.control_rides == (pytest.approx(np.mean(same)) if same else None)
        assert row.lift == (pytest.approx(np.mean(later) - np.mean(same)) if same else None)


def test_event_study_counts_customers_without_rides(spark):
    day = date(2024, 6, 1)
    days = spark.createDataFrame(
        [(day, 1, 3), (day, 2, 1), (day + timedelta(days=1), 1, 0), (day, 9, 5)],
        "created_date date, customer_request_id long, rides long",
    )
    joined = spark.createDataFrame(
        [(1, day), (2, day - timedelta(days=1)), (3, day)], "customer_request_id long, joining_day date"
    )
    assigned = spark.createDataFrame([(2, 4)], "customer_request_id long, assigned_cluster int")
    baseline = spark.createDataFrame([(day, 0, 1.5)], "created_date date, cluster int, avg_rides_per_customer double")
    found = rides_around_joining(days, joined, assigned, baseline, day, day + timedelta(days=1)).collect()
    # On the day after joining, customer 2 has no baseline and customer 1 no baseline either.
    assert {tuple(r) for r in found} == {(0, 2, 1, 3.0, 1.5), (1, 3, 2, 0.5, None), (2, 1, 0, None, None)}


def blobs() -> np.ndarray:
    rng = np.random.default_rng(3)
    return np.concatenate([rng.normal(centre, 0.2, (60, 2)) for centre in ((0, 0), (4, 0), (0, 4), (5, 5))])


def test_segment_counts_match_a_plain_score(spark):
    points = blobs()
    df = spark.createDataFrame([tuple(map(float, p)) for p in points], "x double, y double").repartition(3)
    rows = {r.k: r for r in segment_count_scores(df, ("x", "y"), range(2, 7), seed=42, starts=4).collect()}
    assert max(rows.values(), key=lambda r: r.separation).k == 4
    for k, fit in fit_all(df, ("x", "y"), range(2, 7), seed=42, starts=4).items():
        apart = np.linalg.norm(points[:, None] - fit.centres, axis=2)
        label = apart.argmin(axis=1)
        for j in range(k):
            assert np.allclose(fit.centres[j], points[label == j].mean(axis=0))
        near, other = np.sort(apart, axis=1)[:, :2].T
        row = rows[k]
        assert (row.clusters, row.smallest) == (k, np.bincount(label).min())
        assert row.cost == pytest.approx((near**2).sum())
        assert row.explained == pytest.approx(1 - (near**2).sum() / (points**2).sum())
        assert row.separation == pytest.approx(((other - near) / other).mean())


def test_segment_counts_of_equal_and_missing_points(spark):
    same = spark.createDataFrame([(0.0, 0.0)] * 5, "x double, y double")
    rows = segment_count_scores(same, ("x", "y"), [2, 3], seed=1, starts=2).collect()
    assert [tuple(r) for r in rows] == [(2, 1, 5, 0.0, None, None), (3, 1, 5, 0.0, None, None)]
    assert segment_count_scores(same.limit(0), ("x", "y"), [2], seed=1, starts=2).collect() == []


def test_segment_count_selection_keeps_its_laws(spark, data_root):
    rows = studies.segment_count_selection(spark, f"{data_root}/sf0.001").collect()
    assert [r.k for r in rows] == list(range(2, 11))
    for r in rows:
        assert 1 <= r.clusters <= r.k and r.smallest >= 1 and r.cost >= 0
        assert 0 <= r.explained <= 1 and 0 <= r.separation <= 1
    assert all(a.cost >= b.cost for a, b in zip(rows, rows[1:]))


def test_ride_history_with_an_empty_source(spark):
    extract = spark.createDataFrame(
        [(1, 2, None, " delivered", 1, "xl", 2.5, None)] * 2,
        "request_id long, customer_request_id long, created_date timestamp_ntz, status string, ride long,"
        " service_type string, fare_amount double, ingested_at timestamp_ntz",
    )
    feed = spark.createDataFrame(
        [(7, 1, None, 2, None, "DELIVERED", 1, None, None, "app", 3)],
        "feed_offset long, request_id long, received_at timestamp_ntz, customer_request_id long,"
        " created_date timestamp_ntz, status string, ride long, service_type string, fare_amount double, app string,"
        " messages long",
    )
    both = ride_history(extract, feed)
    assert tuple(both.columns) == HISTORY_COLUMNS
    assert sorted((r.source, r.status, r.messages or 0) for r in both.collect()) == [
        ("extract", " delivered", 0),
        ("extract", " delivered", 0),
        ("feed", "DELIVERED", 3),
    ]
    assert ride_history(extract, feed.limit(0)).count() == 2
    assert ride_history(extract.limit(0), feed).count() == 1
