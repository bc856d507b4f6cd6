"""Targeted customers' post-joining daily totals kept current from the ride stream.

The roster pairs and the segment assignments are fixed before the stream
starts. Each micro-batch's post-joining copies are summed to (day, customer)
partials in their own folder. When the stream has caught up, the days that new
batches touched are recomputed from all their partials and merged into the
stored daily table by whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.operators import attribution as attr
from cohortlift.plans import pipeline as P
from cohortlift.plans.config import DEFAULT_RUN, RunConfig
from cohortlift.sources.scans import roster_pairs, scan_date_range
from cohortlift.sources.store import TableStore, default_store
from cohortlift.sources.tables import RIDE_SCHEMA, Tables
from cohortlift.streaming.common import checkpoint_location, file_stream, refresh_from_parts, run_until_caught_up

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("created_date", T.DateType()),
        T.StructField("customer_request_id", T.LongType()),
        T.StructField("rides", T.LongType()),
        T.StructField("requests", T.LongType()),
        T.StructField("joining_ts", T.TimestampNTZType()),
    ]
)

TARGET_DAILY = "target_daily"
PARTIALS = "target_partials"
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("created_date", T.DateType()),
        T.StructField("customer_request_id", T.LongType()),
        T.StructField("assigned_cluster", T.IntegerType()),
        T.StructField("rides", T.LongType()),
        T.StructField("requests", T.LongType()),
        T.StructField("joining_date", T.DateType()),
    ]
)


def update_target_daily(store: TableStore, seen: int, assignments: DataFrame, default_cluster: int = 0) -> None:
    """Recompute the stored totals of the days in the partials after part ``seen``."""
    days = store.read_parts(PARTIALS, PARTIAL_SCHEMA, after=seen).select("created_date").distinct()
    rows = store.read_parts(PARTIALS, PARTIAL_SCHEMA).join(F.broadcast(days), "created_date", "left_semi")
    daily = attr.finish_target_daily(attr.combine_target_partials(rows), assignments, default_cluster)
    # The table has a folder per day: a day's rows in one task make few files.
    store.merge_days(TARGET_DAILY, daily.repartition("created_date"), "created_date")


def target_daily_activity_stream(
    spark: SparkSession,
    tables_dir: str,
    config: RunConfig = DEFAULT_RUN,
    store: TableStore | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the target stream until it has caught up; return the stored daily table."""
    store = store if store is not None else default_store(spark)
    t = Tables(spark, tables_dir)
    pairs = roster_pairs(t.roster()).checkpoint()
    # Fixed when the stream first starts: a restart keeps every customer's segment.
    if not store.has("target_assignments"):
        store.replace("target_assignments", P.assign_targets(t.rides(), t.roster(), t.profiles(), config))
    assignments = store.read("target_assignments").select("customer_request_id", "assigned_cluster")
    stream = file_stream(spark, RIDE_SCHEMA, source_path or t.stream_path("ride_requests"), max_files_per_trigger)
    rows = scan_date_range(stream, config.programme_start, config.as_of, columns=None)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        store.write_part(PARTIALS, batch_id, attr.target_day_partials(attr.post_join(attr.target_copies(df, pairs))))

    writer = rows.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint_location(store, "target_daily_activity")
    )
    run_until_caught_up(writer, f"targets_{abs(hash(store.root))}")
    refresh_from_parts(
        store, PARTIALS, lambda seen: update_target_daily(store, seen, assignments, config.default_cluster)
    )
    return store.read_days(TARGET_DAILY, DAILY_SCHEMA)
