"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd

from cohortlift.plans import jobs
from cohortlift.plans import reference_sql as R

from .helpers import duck


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    # Values are compared to 1e-12: the two engines may differ in the last bits
    # of a computed feature such as a variance.
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=1e-12, abs_tol=1e-12)]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= tol * n


def test_feature_quantiles_within_rank_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    features = duck(tables, R.POPULATION_FEATURES_SQL)
    for row in jobs.approx_feature_quantiles(spark, tables).collect():
        assert row.n == len(features)
        assert _rank_ok(features[row.feature].tolist(), row.q, row.value), row


def test_target_ride_quantiles_within_rank_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    daily = duck(tables, R.TARGET_DAILY_ACTIVITY_SQL)
    for row in jobs.approx_target_daily_rides_quantiles(spark, tables).collect():
        values = daily.loc[daily.assigned_cluster == row.assigned_cluster, "rides"].tolist()
        assert row.n == len(values) and _rank_ok(values, row.q, row.rides_q), row


def test_approx_customers_within_five_percent(spark, data_root):
    tables = f"{data_root}/odd"
    exact = duck(tables, R.CLUSTER_DAILY_BASELINE_SQL).set_index(["created_date", "cluster"])
    got = jobs.approx_cluster_daily_customers(spark, tables).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact.loc[(pd.Timestamp(r.created_date), r.cluster)]
        assert r.total_rides == e.total_rides
        assert r.approx_customers >= 1 and abs(r.approx_customers - e.unique_customers) <= 0.05 * e.unique_customers
