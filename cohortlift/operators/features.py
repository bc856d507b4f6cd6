"""Behaviour features per customer.

The features are computed in two grouped aggregations with map-side partial
aggregation: rides to the (customer, day) grain, then days to the customer.
The second step gets ``request_days`` and the daily variance without a
distinct aggregate or a join back, and a hot customer holding a large share
of all rows is collapsed map-side before either shuffle, so no single task
receives its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.scalars import one_row
from cohortlift.functions.status import delivered_flag, request_count, ride_count, status_request_flag
from cohortlift.functions.time import elapsed_days

# The seven clustering features, in model order.
FEATURES = (
    "recency",
    "period_days",
    "delivered_orders",
    "avg_delivered_daily",
    "variance_delivered_daily",
    "avg_time_between_delivered",
    "avg_requests_daily",
)

# Every per-customer column of the population feature table, in output order.
FEATURE_TABLE_COLUMNS = (
    "customer_request_id",
    "first_order_date",
    "last_order_date",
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

# The target feature table drops the two frequency columns.
TARGET_FEATURE_COLUMNS = tuple(c for c in FEATURE_TABLE_COLUMNS if c not in ("request_freq_daily", "delivered_freq_daily"))

# Numeric per-segment means stored as segment profiles, in stored order.
PROFILE_COLUMNS = (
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


def customer_daily_activity(rides: DataFrame, customer_col: str = "customer_request_id") -> DataFrame:
    """Activity per customer and calendar day, repeats counted.

    Columns: customer, ``created_date`` (DATE), ``row_count``, ``delivered``
    and ``status_requests`` (status rules), ``rides`` and ``requests`` (ride
    rules), and the first and last timestamps of the day. Rows with a null
    ``created_date`` are left out.
    """
    return (
        rides.filter(F.col("created_date").isNotNull())
        .groupBy(F.col(customer_col), F.to_date("created_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(delivered_flag()).cast("bigint").alias("delivered"),
            F.sum(status_request_flag()).cast("bigint").alias("status_requests"),
            F.sum(ride_count()).cast("bigint").alias("rides"),
            F.sum(request_count()).cast("bigint").alias("requests"),
            F.min("created_date").alias("first_ts"),
            F.max("created_date").alias("last_ts"),
        )
        .withColumnRenamed("day", "created_date")
    )


def _period_columns(first: Column, last: Column) -> dict[str, Column]:
    raw = elapsed_days(first, last) + F.lit(1)
    period = F.when(raw <= 0, F.lit(1).cast("bigint")).otherwise(raw)
    return {"period_days": period}


def features_from_daily(daily: DataFrame, reference: Column, customer_col: str = "customer_request_id") -> DataFrame:
    """The full feature table from (customer, day) activity and a reference instant.

    ``daily`` has the columns of :func:`customer_daily_activity`; ``reference``
    is the instant recency is measured from. Elapsed days count whole 24-hour
    periods. ``avg_time_between_delivered`` is the closed formula
    ``period_days / (delivered_orders - 1)``, or ``period_days`` with at most
    one delivery.
    """
    per_customer = daily.groupBy(customer_col).agg(
        F.min("first_ts").alias("first_order_date"),
        F.max("last_ts").alias("last_order_date"),
        F.sum("delivered").cast("bigint").alias("delivered_orders"),
        F.sum("status_requests").cast("bigint").alias("total_requests"),
        F.count(F.lit(1)).alias("request_days"),
        F.coalesce(F.var_samp("delivered"), F.lit(0.0)).alias("variance_delivered_daily"),
    )
    out = per_customer.withColumns(
        {
            "recency": elapsed_days(F.col("last_order_date"), reference),
            **_period_columns(F.col("first_order_date"), F.col("last_order_date")),
        }
    )
    p = F.col("period_days").cast("double")
    n = F.col("delivered_orders")
    out = out.withColumns(
        {
            "period_weeks": p / F.lit(7.0),
            "avg_delivered_daily": n / p,
            "avg_requests_daily": F.col("total_requests") / p,
            "request_freq_daily": F.col("request_days") / p,
            "delivered_freq_daily": n / p,
            "avg_time_between_delivered": F.when(n > 1, p / (n - 1)).otherwise(p),
        }
    )
    cols = [c if c != "customer_request_id" else customer_col for c in FEATURE_TABLE_COLUMNS]
    return out.select(*cols)


def latest_instant(daily: DataFrame) -> Column:
    """The latest timestamp of (customer, day) activity, as a constant."""
    return one_row(daily.agg(F.max("last_ts").alias("m")))["m"]


def customer_features(rides: DataFrame, customer_col: str = "customer_request_id") -> DataFrame:
    """The full feature table, one row per customer with rows.

    ``recency`` is measured from the latest ``created_date`` over *all* the
    given rows, so the caller chooses the population by choosing the rows.
    """
    # The reference instant comes from the rows themselves: a one-column scan
    # with a partial max, computed once, rather than a second run of both
    # aggregations.
    reference = one_row(rides.filter(F.col("created_date").isNotNull()).agg(F.max("created_date").alias("m")))["m"]
    return features_from_daily(customer_daily_activity(rides, customer_col), reference, customer_col)
