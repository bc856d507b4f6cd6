"""Windowed scans of the ride extract and the roster.

Windows are half-open on timestamps, ``[start 00:00, finish + 1 day 00:00)``,
so both calendar dates are included whole. The bounds are literals on the bare
``created_date`` column, which Catalyst pushes into the Parquet scan; a null
``created_date`` never qualifies.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.time import as_date, ntz

RIDE_COLUMNS = ("request_id", "customer_request_id", "created_date", "status", "ride")


def scan_date_range(
    rides: DataFrame,
    start_date: date | datetime | str,
    finish_date: date | datetime | str,
    columns: tuple[str, ...] | None = RIDE_COLUMNS,
    time_col: str = "created_date",
) -> DataFrame:
    """Rides created between two calendar dates, both included whole.

    Repeated rows are kept as often as they occur; nothing is converted.
    """
    start = as_date(start_date)
    end = as_date(finish_date) + timedelta(days=1)
    out = rides.filter((F.col(time_col) >= ntz(start)) & (F.col(time_col) < ntz(end)))
    return out.select(*columns) if columns else out


def scan_trailing_window(
    rides: DataFrame,
    as_of: date | datetime | str,
    days: int = 56,
    columns: tuple[str, ...] | None = RIDE_COLUMNS,
) -> DataFrame:
    """Rides from ``days`` days before the run date through the run date.

    With the default 56 days this covers 57 calendar dates, both ends whole.
    """
    end = as_date(as_of)
    return scan_date_range(rides, end - timedelta(days=days), end, columns)


def roster_pairs(roster: DataFrame, keep_null_dates: bool = False) -> DataFrame:
    """Distinct ``(customer_id, joining_date)`` pairs of the roster.

    A customer enrolled on two dates yields two pairs; list names and load
    times play no part. Null joining dates are dropped unless asked for, since
    they can never qualify a ride for either period.
    """
    pairs = roster.select("customer_id", "joining_date").distinct()
    if not keep_null_dates:
        pairs = pairs.filter(F.col("joining_date").isNotNull())
    return pairs


def scan_target_rides(
    rides: DataFrame,
    roster: DataFrame,
    start: date | datetime | str,
    as_of: date | datetime | str,
    columns: tuple[str, ...] | None = RIDE_COLUMNS,
) -> DataFrame:
    """Rides of rostered customers from the programme start through the run date.

    A semi join: each ride appears as often as in the input, however many
    roster rows its customer has. Spark broadcasts the roster's distinct ids
    when adaptive execution measures them small, and shuffles otherwise.
    """
    window = scan_date_range(rides, start, as_of, columns)
    ids = roster.select(F.col("customer_id").alias("customer_request_id")).distinct()
    return window.join(ids, "customer_request_id", "left_semi")


def union_extracts(*frames: DataFrame) -> DataFrame:
    """Append extracts by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


HISTORY_COLUMNS = (
    "source",
    "request_id",
    "customer_request_id",
    "created_date",
    "status",
    "ride",
    "service_type",
    "fare_amount",
    "ingested_at",
    "feed_offset",
    "received_at",
    "app",
    "messages",
)


def ride_history(extract: DataFrame, feed_rides: DataFrame) -> DataFrame:
    """The store extract and the feed's current rides in one table, told apart by ``source``.

    Every row of both stays as it is; a column that one of them lacks is null on
    its rows. Request ids are numbered by each source for itself.
    """
    both = union_extracts(
        extract.withColumn("source", F.lit("extract")), feed_rides.withColumn("source", F.lit("feed"))
    )
    return both.select(*HISTORY_COLUMNS)
