"""Streams over rides arriving in several files, stopped and restarted part-way."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cohortlift.plans import reference_sql as R
from cohortlift.streaming import (
    cluster_daily_baseline_stream,
    ride_feed_stream_daily_counts,
    ride_feed_stream_ingest,
    target_daily_activity_stream,
)

from .helpers import assert_same, duck


def _split(src: str, order: str, parts: int, folder) -> list[str]:
    """Write a table as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.mark.parametrize(
    "job,sql",
    [
        (cluster_daily_baseline_stream, R.CLUSTER_DAILY_BASELINE_STREAM_SQL),
        (target_daily_activity_stream, R.TARGET_DAILY_ACTIVITY_STREAM_SQL),
    ],
)
def test_ride_streams_survive_a_restart(spark, data_root, store, tmp_path, job, sql):
    tables = f"{data_root}/odd"
    staged, source = tmp_path / "staged", tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    files = _split(f"{tables}/ride_requests.parquet", "ingested_at", 4, staged)
    for f in files[:2]:
        os.link(f, source / os.path.basename(f))
    job(spark, tables, store=store, source_path=str(source), max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, source / os.path.basename(f))
    result = job(spark, tables, store=store, source_path=str(source), max_files_per_trigger=1)
    assert_same(result, duck(tables, sql))


@pytest.mark.parametrize(
    "job,sql",
    [
        (ride_feed_stream_ingest, R.RIDE_FEED_STREAM_INGEST_SQL),
        (ride_feed_stream_daily_counts, R.RIDE_FEED_STREAM_DAILY_COUNTS_SQL),
    ],
)
def test_feed_streams_in_several_batches(spark, data_root, store, tmp_path, job, sql):
    tables = f"{data_root}/odd"
    _split(f"{tables}/ride_feed.parquet", "feed_offset", 3, tmp_path)
    result = job(spark, tables, store=store, source_path=str(tmp_path), max_files_per_trigger=1)
    assert_same(result, duck(tables, sql))


@pytest.mark.parametrize(
    "job,table,order,parts,sql",
    [
        (target_daily_activity_stream, "ride_requests", "ingested_at", "target_partials", R.TARGET_DAILY_ACTIVITY_STREAM_SQL),
        (ride_feed_stream_daily_counts, "ride_feed", "feed_offset", "feed_latest", R.RIDE_FEED_STREAM_DAILY_COUNTS_SQL),
        (cluster_daily_baseline_stream, "ride_requests", "ingested_at", "baseline_partials", R.CLUSTER_DAILY_BASELINE_STREAM_SQL),
    ],
)
def test_small_files_share_a_batch(spark, data_root, store, tmp_path, job, table, order, parts, sql):
    tables = f"{data_root}/odd"
    _split(f"{tables}/{table}.parquet", order, 5, tmp_path)
    result = job(spark, tables, store=store, source_path=str(tmp_path))
    assert store.last_part(parts) == 0
    assert_same(result, duck(tables, sql))
