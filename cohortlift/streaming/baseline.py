"""Segment daily baseline kept current from the ride stream.

Each micro-batch is summed to (day, customer) partials and written to its own
folder. When the stream has caught up, the baseline rows of the days that new
batches touched are recomputed from all partials of those days, which gives
exact distinct-customer counts, and the small baseline table (days x segments)
is replaced. Late rows update
their own day whenever they arrive; a replayed batch rewrites its own
partials, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.functions.time import as_date
from cohortlift.operators.attribution import (
    BASELINE_COLUMNS,
    attach_segment,
    baseline_from_customer_days,
    customer_day_totals,
)
from cohortlift.plans.config import DEFAULT_RUN, RunConfig
from cohortlift.sources.scans import scan_trailing_window
from cohortlift.sources.store import TableStore, default_store
from cohortlift.sources.tables import RIDE_SCHEMA, Tables
from cohortlift.streaming.common import checkpoint_location, file_stream, refresh_from_parts, run_until_caught_up

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("created_date", T.DateType()),
        T.StructField("customer_request_id", T.LongType()),
        T.StructField("rides", T.LongType()),
        T.StructField("requests", T.LongType()),
    ]
)

BASELINE = "cluster_daily_baseline"
PARTIALS = "baseline_partials"


def update_baseline(store: TableStore, seen: int, labels: DataFrame, default_cluster: int = 0) -> None:
    """Recompute the stored baseline of the days in the partials after part ``seen``."""
    touched = store.read_parts(PARTIALS, PARTIAL_SCHEMA, after=seen).select("created_date").distinct()
    rows = store.read_parts(PARTIALS, PARTIAL_SCHEMA).join(F.broadcast(touched), "created_date", "left_semi")
    customer_days = rows.groupBy("created_date", "customer_request_id").agg(
        F.sum("rides").alias("rides"), F.sum("requests").alias("requests")
    )
    recomputed = baseline_from_customer_days(attach_segment(customer_days, labels, default_cluster))
    if store.has(BASELINE):
        kept = store.read(BASELINE).join(F.broadcast(touched), "created_date", "left_anti")
        recomputed = kept.unionByName(recomputed)
    store.replace(BASELINE, recomputed.select(*BASELINE_COLUMNS))


def cluster_daily_baseline_stream(
    spark: SparkSession,
    tables_dir: str,
    config: RunConfig = DEFAULT_RUN,
    store: TableStore | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the baseline stream until it has caught up; return the stored baseline.

    ``source_path`` is a folder (or glob) of ride files arriving in ingestion
    order; by default the ride table of ``tables_dir``. Labels are static.
    """
    store = store if store is not None else default_store(spark)
    t = Tables(spark, tables_dir)
    labels = t.labels()
    stream = file_stream(spark, RIDE_SCHEMA, source_path or t.stream_path("ride_requests"), max_files_per_trigger)
    rows = scan_trailing_window(stream, as_date(config.as_of), config.window_days, columns=None)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        store.write_part(PARTIALS, batch_id, customer_day_totals(df))

    writer = rows.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint_location(store, "cluster_daily_baseline")
    )
    run_until_caught_up(writer, f"baseline_{abs(hash(store.root))}")
    refresh_from_parts(store, PARTIALS, lambda seen: update_baseline(store, seen, labels, config.default_cluster))
    if not store.has(BASELINE):
        return spark.createDataFrame([], "created_date date, cluster int, total_rides bigint, total_requests bigint, "
                                     "unique_customers bigint, avg_rides_per_customer double, avg_requests_per_customer double")
    return store.read(BASELINE)
