"""Streams over the raw ride feed.

``ride_feed_stream_ingest`` appends typed rides and drops replays. A replay
repeats a message's request id and payload text, so message identity is the
request id plus a SHA-256 of the payload. Each micro-batch appends the first
copy of every identity it holds, and reading keeps the smallest offset of each
across batches, so neither the order of arrival nor a restart matters and the
stream holds no state. Rejected messages go to a quarantine table through
Spark's exactly-once file sink.

``ride_feed_stream_daily_counts`` appends each batch's latest message per
request. When the stream has caught up, the latest of these across batches is
the request's state, and the days are counted again from it, so a request that
moved to another day or status counts only there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.functions.status import CANCELLED, DELIVERED, ride_count
from cohortlift.sources.feed import PARSED_COLUMNS, parse_messages
from cohortlift.sources.store import TableStore, default_store
from cohortlift.sources.tables import FEED_SCHEMA, Tables
from cohortlift.streaming.common import checkpoint_location, file_stream, refresh_from_parts, run_until_caught_up

RIDE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_request_id", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("ride", T.LongType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("app", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

_INGESTED_SCHEMA = T.StructType([*RIDE_ROW_SCHEMA.fields, T.StructField("payload_sha", T.StringType())])


def ride_feed_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the feed until caught up; return the typed ride table without replays.

    Files may arrive in any order. Updates (same request, different
    payload) are all kept; among replays only the smallest offset is kept.
    """
    store = store if store is not None else default_store(spark)
    path = source_path or Tables(spark, tables_dir).stream_path("ride_feed")
    parsed = parse_messages(file_stream(spark, FEED_SCHEMA, path, max_files_per_trigger))

    quarantine_path = f"{store.root}/feed_stream_quarantine"
    bad = parsed.filter(F.col("reason").isNotNull()).select("feed_offset", "received_at", "payload", "reason")
    run_until_caught_up(
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint_location(store, "feed_quarantine")),
        f"feed_quarantine_{abs(hash(store.root))}",
    )

    valid = parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS, F.sha2("payload", 256).alias("payload_sha"))
    run_until_caught_up(
        valid.writeStream.foreachBatch(lambda df, batch_id: store.write_part("feed_rides", batch_id, first_copies(df)))
        .option("checkpointLocation", checkpoint_location(store, "feed_rides")),
        f"feed_rides_{abs(hash(store.root))}",
    )
    return first_copies(store.read_parts("feed_rides", _INGESTED_SCHEMA)).select(*PARSED_COLUMNS)


def first_copies(rides: DataFrame) -> DataFrame:
    """Of messages with the same request and payload, the one with the smallest offset."""
    first = F.min_by(F.struct(*PARSED_COLUMNS), F.col("feed_offset")).alias("first")
    return rides.groupBy("request_id", "payload_sha").agg(first).select("first.*", "payload_sha")


def read_stream_quarantine(spark: SparkSession, store: TableStore) -> DataFrame:
    """Messages the ingest stream rejected, read through the sink's commit log."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{store.root}/feed_stream_quarantine")


LATEST = "feed_latest"
COUNTS = "feed_daily_counts"

_LATEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("customer_request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("ride", T.LongType()),
    ]
)

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("created_date", T.DateType()),
        T.StructField("requests", T.LongType()),
        T.StructField("delivered", T.LongType()),
        T.StructField("cancelled", T.LongType()),
        T.StructField("rides", T.LongType()),
        T.StructField("customers", T.LongType()),
    ]
)


def latest_messages(messages: DataFrame) -> DataFrame:
    """Each request's message received last (larger offset on ties)."""
    rest = [c for c in _LATEST_SCHEMA.fieldNames() if c != "request_id"]
    latest = F.max_by(F.struct(*rest), F.struct("received_at", "feed_offset")).alias("latest")
    return messages.groupBy("request_id").agg(latest).select("request_id", "latest.*")


def daily_counts(current: DataFrame) -> DataFrame:
    """Per day: requests, delivered, cancelled, rides and distinct customers."""
    return current.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == DELIVERED).alias("delivered"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.sum(ride_count()).cast("bigint").alias("rides"),
        F.count_distinct("customer_request_id").alias("customers"),
    )


def ride_feed_stream_daily_counts(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the daily-count stream until caught up; return the stored counts."""
    store = store if store is not None else default_store(spark)
    path = source_path or Tables(spark, tables_dir).stream_path("ride_feed")
    valid = parse_messages(file_stream(spark, FEED_SCHEMA, path, max_files_per_trigger)).filter(F.col("reason").isNull())
    valid = valid.withColumn("created_date", F.to_date("created_date")).select(*_LATEST_SCHEMA.fieldNames())
    run_until_caught_up(
        valid.writeStream.foreachBatch(lambda df, batch_id: store.write_part(LATEST, batch_id, latest_messages(df)))
        .option("checkpointLocation", checkpoint_location(store, "feed_daily_counts")),
        f"feed_counts_{abs(hash(store.root))}",
    )

    def recount(_: int) -> None:
        current = latest_messages(store.read_parts(LATEST, _LATEST_SCHEMA))
        store.replace(COUNTS, daily_counts(current.filter(F.col("created_date").isNotNull())))

    refresh_from_parts(store, LATEST, recount)
    if not store.has(COUNTS):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return store.read(COUNTS)
