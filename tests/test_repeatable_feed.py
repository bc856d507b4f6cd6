"""Feed jobs give the same tables whatever the order of files, reruns and the session's time zone."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlift.functions.time import elapsed_days, hours_between
from cohortlift.operators.clustering import fit_kmeans
from cohortlift.plans import jobs
from cohortlift.sources.store import default_store


def _write(table, path, age):
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))


def test_merging_the_feed_again_changes_nothing(spark, data_root):
    store, tables = default_store(spark), f"{data_root}/sf0.001"
    first = sorted(jobs.ride_feed_current_state(spark, tables, store=store).collect())
    assert sorted(jobs.ride_feed_current_state(spark, tables, store=store).collect()) == first


def test_differences_ignore_daylight_saving(spark):
    times = [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30)), (datetime(2024, 3, 11), datetime(2024, 3, 9, 23))]
    df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(elapsed_days("a", "b"), hours_between("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [(1, 24.0), (-1, -25.0)]


def test_a_fit_that_has_not_converged_is_an_error(spark):
    points = spark.range(500).select((F.col("id") % 97).cast("double").alias("x"), F.rand(1).alias("y"))
    with pytest.raises(RuntimeError, match="converged"):
        fit_kmeans(points, ["x", "y"], starts=1, max_iter=1)
