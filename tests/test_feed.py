"""The feed parser, quarantine, current state and feed streams against reference SQL."""

from __future__ import annotations

import pytest

from cohortlift.plans import jobs
from cohortlift.plans import reference_sql as R
from cohortlift.streaming import ride_feed_stream_daily_counts, ride_feed_stream_ingest

from .helpers import assert_same, duck

CASES = {
    "ride_feed_parse": (jobs.ride_feed_parse, R.RIDE_FEED_PARSE_SQL),
    "ride_feed_quarantine": (jobs.ride_feed_quarantine, R.RIDE_FEED_QUARANTINE_SQL),
    "ride_feed_current_state": (jobs.ride_feed_current_state, R.RIDE_FEED_CURRENT_STATE_SQL),
    "ride_feed_late_messages": (jobs.ride_feed_late_messages, R.RIDE_FEED_LATE_MESSAGES_SQL),
    "ride_feed_stream_ingest": (ride_feed_stream_ingest, R.RIDE_FEED_STREAM_INGEST_SQL),
    "ride_feed_stream_daily_counts": (ride_feed_stream_daily_counts, R.RIDE_FEED_STREAM_DAILY_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables, sql))


def test_parse_and_quarantine_partition_the_feed(spark, data_root):
    tables = f"{data_root}/odd"
    parsed = jobs.ride_feed_parse(spark, tables).select("feed_offset")
    rejected = jobs.ride_feed_quarantine(spark, tables).select("feed_offset")
    total = spark.read.parquet(f"{tables}/ride_feed.parquet").count()
    both = parsed.unionByName(rejected)
    assert both.count() == total
    assert both.distinct().count() == total
