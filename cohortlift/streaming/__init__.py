"""Structured Streaming jobs that keep stored tables current as rows arrive.

All four jobs follow one pattern. The stream's source offsets live in a
checkpoint next to the store, and each micro-batch is written by
``foreachBatch`` in a way that is idempotent in the batch id: a batch replayed
after a crash rewrites exactly what its first attempt wrote, so nothing is
counted twice. Aggregates that cannot be updated by adding (distinct
customers, latest state per request) are recomputed from compact per-batch
partials once the stream has caught up, so a run reads them once, however many
batches it took.
"""

from cohortlift.streaming.baseline import cluster_daily_baseline_stream
from cohortlift.streaming.feed import ride_feed_stream_daily_counts, ride_feed_stream_ingest
from cohortlift.streaming.targets import target_daily_activity_stream

__all__ = [
    "cluster_daily_baseline_stream",
    "ride_feed_stream_daily_counts",
    "ride_feed_stream_ingest",
    "target_daily_activity_stream",
]
