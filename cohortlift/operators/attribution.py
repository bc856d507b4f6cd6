"""Target periods, daily totals, segment baselines and the lift split.

A targeted customer's rides are copied once per roster pair (customer,
joining date), so a customer enrolled twice has a ride counted once for each
joining date it qualifies for. Rides strictly before a joining date describe
behaviour before the programme; rides strictly after it are measured against
the segment baseline; a ride exactly at the joining time is in neither.

The baseline is each segment's daily rides per *active* customer. Rows are
summed to the (day, customer) grain before the segment lookup, so the lookup
joins one row per active customer-day instead of one per ride and a hot
customer never dominates a join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.status import delivered_flag, request_count, ride_count, status_request_flag

BASELINE_COLUMNS = (
    "created_date",
    "cluster",
    "total_rides",
    "total_requests",
    "unique_customers",
    "avg_rides_per_customer",
    "avg_requests_per_customer",
)

TARGET_DAILY_COLUMNS = ("created_date", "customer_request_id", "assigned_cluster", "rides", "requests", "joining_date")

LIFT_COLUMNS = TARGET_DAILY_COLUMNS + (
    "avg_rides_per_customer",
    "avg_requests_per_customer",
    "incremental_rides",
    "organic_rides",
    "incremental_requests",
    "organic_requests",
)


# A customer's rides are dealt to this many join keys by their time.
RIDE_SPREAD = 16


def target_copies(rides: DataFrame, pairs: DataFrame) -> DataFrame:
    """One copy of each ride per roster pair of its customer, with ``joining_date``.

    Adaptive execution broadcasts the roster when it measures small. Otherwise
    rides are shuffled by customer and a slice of their time, so a customer
    holding a large share of all rows is spread over several tasks. The slice
    isn't part of any later grouping: rows are partially summed and shuffled
    again after the join, which also lets adaptive execution split a slice
    that is still too large.
    """
    roster = pairs.select(
        F.col("customer_id").alias("customer_request_id"),
        "joining_date",
        F.explode(F.sequence(F.lit(0), F.lit(RIDE_SPREAD - 1))).alias("_slice"),
    )
    sliced = rides.withColumn("_slice", F.pmod(F.xxhash64("created_date"), F.lit(RIDE_SPREAD)).cast("int"))
    return sliced.join(roster, ["customer_request_id", "_slice"], "inner").drop("_slice")


def pre_join(copies: DataFrame) -> DataFrame:
    """Copies dated strictly before their joining date."""
    return copies.filter(F.col("created_date") < F.col("joining_date"))


def post_join(copies: DataFrame) -> DataFrame:
    """Copies dated strictly after their joining date."""
    return copies.filter(F.col("created_date") > F.col("joining_date"))


def target_day_grain(copies: DataFrame) -> DataFrame:
    """Roster copies summed per (customer, calendar day, period).

    ``period`` is ``pre`` for copies strictly before their joining date and
    ``post`` strictly after; copies exactly at it are dropped. The columns
    are those of the customer-day activity (row, delivered and request
    counts, rides, requests, first and last time) plus ``joining_ts``, the
    latest joining date among the copies. Both the pre-joining features and
    the post-joining daily totals are built from this one aggregate, so the
    programme window is scanned and joined to the roster once.
    """
    period = (
        F.when(F.col("created_date") < F.col("joining_date"), F.lit("pre"))
        .when(F.col("created_date") > F.col("joining_date"), F.lit("post"))
    )
    return (
        copies.withColumn("period", period)
        .filter(F.col("period").isNotNull())
        .groupBy("customer_request_id", F.to_date("created_date").alias("created_date"), "period")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(delivered_flag()).cast("bigint").alias("delivered"),
            F.sum(status_request_flag()).cast("bigint").alias("status_requests"),
            F.sum(ride_count()).cast("bigint").alias("rides"),
            F.sum(request_count()).cast("bigint").alias("requests"),
            F.min("created_date").alias("first_ts"),
            F.max("created_date").alias("last_ts"),
            F.max("joining_date").alias("joining_ts"),
        )
    )


def target_day_partials(post_copies: DataFrame) -> DataFrame:
    """Post-joining copies summed per (calendar day, customer).

    Columns: ``created_date``, ``customer_request_id``, ``rides``,
    ``requests`` and ``joining_ts``, the latest qualifying joining time. The
    result is additive: partials of disjoint row sets combine by sum and max.
    """
    return post_copies.groupBy(F.to_date("created_date").alias("created_date"), "customer_request_id").agg(
        F.sum(ride_count()).cast("bigint").alias("rides"),
        F.sum(request_count()).cast("bigint").alias("requests"),
        F.max("joining_date").alias("joining_ts"),
    )


def combine_target_partials(partials: DataFrame) -> DataFrame:
    """Merge partials of the same (day, customer) into one."""
    return partials.groupBy("created_date", "customer_request_id").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.max("joining_ts").alias("joining_ts"),
    )


def finish_target_daily(partials: DataFrame, assignments: DataFrame, default_cluster: int = 0) -> DataFrame:
    """Attach the assigned segment to (day, customer) partials."""
    assigned = assignments.select("customer_request_id", F.col("assigned_cluster").cast("int").alias("_assigned"))
    return partials.join(assigned, "customer_request_id", "left").select(
        "created_date",
        "customer_request_id",
        F.coalesce(F.col("_assigned"), F.lit(default_cluster)).cast("int").alias("assigned_cluster"),
        "rides",
        "requests",
        F.to_date("joining_ts").alias("joining_date"),
    )


def target_daily_totals(post_copies: DataFrame, assignments: DataFrame, default_cluster: int = 0) -> DataFrame:
    """Per calendar day and customer: rides, requests and the latest joining date.

    ``assigned_cluster`` comes from ``assignments`` (customer ->
    ``assigned_cluster``); customers without one get ``default_cluster``.
    The totals are formed before the assignment lookup, so the join sees one
    row per customer-day.
    """
    return finish_target_daily(target_day_partials(post_copies), assignments, default_cluster)


def customer_day_totals(rows: DataFrame) -> DataFrame:
    """Rides and requests per (calendar day, customer), rows with a date only."""
    return (
        rows.filter(F.col("created_date").isNotNull())
        .groupBy(F.to_date("created_date").alias("created_date"), "customer_request_id")
        .agg(
            F.sum(ride_count()).cast("bigint").alias("rides"),
            F.sum(request_count()).cast("bigint").alias("requests"),
        )
    )


def attach_segment(df: DataFrame, labels: DataFrame, default_cluster: int = 0) -> DataFrame:
    """Add ``cluster`` from a customer -> cluster table, defaulting when absent."""
    lab = labels.select("customer_request_id", F.col("cluster").cast("int").alias("_label"))
    return df.join(lab, "customer_request_id", "left").withColumn(
        "cluster", F.coalesce(F.col("_label"), F.lit(default_cluster)).cast("int")
    ).drop("_label")


def baseline_from_customer_days(customer_days: DataFrame) -> DataFrame:
    """Segment baseline from (day, customer, cluster) totals.

    Each input row is one active customer on one day, so counting rows counts
    distinct customers exactly, with no distinct aggregate.
    """
    return (
        customer_days.groupBy("created_date", "cluster")
        .agg(
            F.sum("rides").cast("bigint").alias("total_rides"),
            F.sum("requests").cast("bigint").alias("total_requests"),
            F.count(F.lit(1)).alias("unique_customers"),
        )
        .withColumns(
            {
                "avg_rides_per_customer": F.col("total_rides") / F.col("unique_customers"),
                "avg_requests_per_customer": F.col("total_requests") / F.col("unique_customers"),
            }
        )
        .select(*BASELINE_COLUMNS)
    )


def cluster_daily_baseline(rows: DataFrame, labels: DataFrame, default_cluster: int = 0) -> DataFrame:
    """Per calendar day and segment: totals, active customers and averages.

    Every row counts, repeats included; customers without a label fall in
    ``default_cluster``. Averages divide by customers active that day, not by
    segment size, and are not rounded here.
    """
    return baseline_from_customer_days(attach_segment(customer_day_totals(rows), labels, default_cluster))


def split_lift(target_daily: DataFrame, baseline: DataFrame) -> DataFrame:
    """Split each target day into organic rides and the excess over the baseline.

    Rows whose day has no baseline for any segment are dropped. The baseline
    of the row's segment is rounded half to even *before* subtracting; the
    excess is clipped at 0 and the rest is organic. Without a baseline for
    the segment all four split columns are null. A row dated before its
    joining date would be all organic.

    The baseline has one row per day and segment, so it is broadcast.
    """
    days = baseline.select("created_date").distinct()
    kept = target_daily.join(F.broadcast(days), "created_date", "left_semi")
    rounded = baseline.select(
        "created_date",
        F.col("cluster").cast("int").alias("assigned_cluster"),
        F.bround("avg_rides_per_customer", 0).cast("bigint").alias("avg_rides_per_customer"),
        F.bround("avg_requests_per_customer", 0).cast("bigint").alias("avg_requests_per_customer"),
    )
    joined = kept.join(F.broadcast(rounded), ["created_date", "assigned_cluster"], "left")
    before = F.col("created_date") < F.col("joining_date")

    def excess(actual: str, base: str):
        return (
            F.when(before, F.lit(0).cast("bigint"))
            .when(F.col(base).isNotNull(), F.greatest(F.col(actual) - F.col(base), F.lit(0).cast("bigint")))
            .otherwise(F.lit(None).cast("bigint"))
        )

    out = joined.withColumns(
        {
            "incremental_rides": excess("rides", "avg_rides_per_customer"),
            "incremental_requests": excess("requests", "avg_requests_per_customer"),
        }
    ).withColumns(
        {
            "organic_rides": F.col("rides") - F.col("incremental_rides"),
            "organic_requests": F.col("requests") - F.col("incremental_requests"),
        }
    )
    return out.select(*LIFT_COLUMNS)
