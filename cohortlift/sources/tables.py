"""Input tables: declared schemas, validation and readers.

Each input is one Parquet table under a tables folder, ``<dir>/<name>.parquet``
(a file or a folder of files). Readers select only the columns a job needs, so
Catalyst prunes the scan, and they validate the columns they rely on instead of
trusting whatever types the files carry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RIDE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_request_id", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("ride", T.LongType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Columns every ride extract must carry, with their types.
RIDE_REQUIRED = {
    "customer_request_id": T.LongType(),
    "created_date": T.TimestampNTZType(),
    "status": T.StringType(),
    "ride": T.LongType(),
}

ENROLLMENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("joining_date", T.TimestampNTZType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("locked_at", T.TimestampNTZType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("customer_request_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("labelled_at", T.TimestampNTZType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType())]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "delivered_orders",
            "total_requests",
            "request_days",
            "recency",
            "period_days",
            "period_weeks",
            "avg_delivered_daily",
            "avg_requests_daily",
            "request_freq_daily",
            "delivered_freq_daily",
            "variance_delivered_daily",
            "avg_time_between_delivered",
        )
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


def require_columns(df: DataFrame, required: Mapping[str, T.DataType], what: str = "input") -> DataFrame:
    """Fail unless ``df`` has every required column with the required type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    if missing:
        raise SchemaError(f"{what} lacks required column(s): {', '.join(missing)}")
    wrong = [f"{c} is {fields[c].simpleString()}, expected {t.simpleString()}" for c, t in required.items() if fields[c] != t]
    if wrong:
        raise SchemaError(f"{what} has mistyped column(s): {'; '.join(wrong)}")
    return df


class Tables:
    """The input tables of one tables folder.

    >>> t = Tables(spark, "/data/rides")   # doctest: +SKIP
    >>> t.rides().filter(...)
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def rides(self) -> DataFrame:
        """The ride extract, checked for the columns the jobs depend on."""
        return require_columns(self.read("ride_requests"), RIDE_REQUIRED, "ride_requests")

    def roster(self) -> DataFrame:
        """Targeted customers with their joining dates (all roster rows)."""
        return require_columns(
            self.read("enrollments"),
            {"customer_id": T.LongType(), "joining_date": T.TimestampNTZType()},
            "enrollments",
        )

    def labels(self) -> DataFrame:
        """Stored segment label per customer."""
        return require_columns(
            self.read("segment_labels"),
            {"customer_request_id": T.LongType(), "cluster": T.IntegerType()},
            "segment_labels",
        ).select("customer_request_id", "cluster")

    def profiles(self) -> DataFrame:
        """Stored per-segment mean profiles, in raw feature units."""
        return self.read("cluster_profiles")

    def feed(self) -> DataFrame:
        """Raw ride messages from the event stream."""
        return require_columns(
            self.read("ride_feed"),
            {"feed_offset": T.LongType(), "payload": T.StringType(), "received_at": T.TimestampNTZType()},
            "ride_feed",
        )

    def stream_path(self, name: str) -> str:
        """Path for a streaming file source over a table.

        A streaming source needs a folder or a glob, so a single-file table is
        addressed through a one-name brace glob.
        """
        return f"{self.tables_dir}/{{{name}.parquet}}"
