"""Data-quality monitors over the ride extract.

Each check is a conditional count inside one aggregate, so the whole report is
a single pass over the table with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.functions.status import CANCELLED, DELIVERED, KNOWN_STATUSES, ride_count
from cohortlift.functions.time import hours_between


#: Rides whose requests one task tells apart.
ROWS_PER_TASK = 250_000


def daily_ride_volume(rides: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows, distinct requests and customers, delivered rows and rides per day.

    Rows are summed per request, then per customer, then per day, so distinct
    values are counted as rows. A request belongs to one customer: copies of a
    request are equal. Nearly every row is a request of its own, so rides are
    first dealt by day and customer to as many tasks as their number needs.
    """
    tasks = -(-rides.count() // rows_per_task) or 1
    dated = rides.filter(F.col("created_date").isNotNull()).withColumn("created_date", F.to_date("created_date"))
    requests = (
        dated.select("created_date", "customer_request_id", "request_id", "status", "ride")
        .repartition(tasks, "created_date", "customer_request_id")
        .groupBy("created_date", "customer_request_id", "request_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("status") == DELIVERED).alias("delivered"),
            F.sum(ride_count()).alias("rides"),
        )
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("row_count", "delivered", "rides")]
    customers = requests.groupBy("created_date", "customer_request_id").agg(
        F.count("request_id").alias("distinct_requests"), *sums
    )
    return (
        customers.groupBy("created_date")
        .agg(
            sums[0],
            F.sum("distinct_requests").cast("bigint").alias("distinct_requests"),
            F.count("customer_request_id").alias("customers"),
            *sums[1:],
        )
        .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_requests"))
    )


def status_vocabulary(rides: DataFrame) -> DataFrame:
    """Every stored status value, byte for byte, with its count and treatment."""
    counted = (
        F.when(F.col("status") == DELIVERED, F.lit("delivered"))
        .when(F.col("status") == CANCELLED, F.lit("request"))
        .otherwise(F.lit("other"))
    )
    return rides.groupBy("status").agg(F.count(F.lit(1)).alias("row_count")).withColumn("counted_as", counted)


def late_arrival_profile(rides: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per ride day: rows, rows later than ``late_hours``, next-day arrivals, max lag."""
    lag = hours_between("created_date", "ingested_at")
    return (
        rides.filter(F.col("created_date").isNotNull())
        .groupBy(F.to_date("created_date").alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(lag > F.lit(late_hours)).alias("late_rows"),
            F.count_if(F.to_date("ingested_at") > F.to_date("created_date")).alias("next_day_or_later"),
            F.max(lag).alias("max_lag_hours"),
        )
    )


def quality_checks() -> dict[str, Column]:
    """Row-level predicates of the extract checks; nulls fail only null checks."""
    status, ride = F.col("status"), F.col("ride")
    return {
        "null_created_date": F.col("created_date").isNull(),
        "null_status": status.isNull(),
        "unknown_status": status.isNotNull() & ~status.isin(*KNOWN_STATUSES),
        "null_ride": ride.isNull(),
        "ride_out_of_range": ride.isNotNull() & ~ride.isin(0, 1),
        "ride_status_mismatch": ((ride > 0) & (status != DELIVERED)) | ((status == DELIVERED) & (ride == 0)),
        "ingested_before_created": F.col("ingested_at") < F.col("created_date"),
    }


def ride_quality_report(rides: DataFrame) -> DataFrame:
    """One row per check: rows failing it and the table's row count.

    ``repeated_row`` counts rows beyond the first of each ``request_id``.
    """
    checks = quality_checks()
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_distinct("request_id").alias("_distinct")]
    aggs += [F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks.items()]
    totals = rides.agg(*aggs).withColumn("repeated_row", F.col("_total") - F.col("_distinct"))
    names = list(checks) + ["repeated_row"]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {stack}) as (check_name, failing_rows)"), "_total").select(
        "check_name", F.col("failing_rows").cast("bigint"), F.col("_total").alias("total_rows")
    )


def failing_rows(rides: DataFrame) -> DataFrame:
    """Every failing row once per check it fails, tagged with ``check_name``.

    Repeats are numbered within their ``request_id`` by a window partitioned on
    that id, so copies stay in small groups.
    """
    checks = quality_checks()
    first = Window.partitionBy("request_id").orderBy("ingested_at", "created_date")
    tagged = rides.withColumn("_copy", F.row_number().over(first))
    names = F.array(
        *[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in checks.items()],
        F.when(F.col("_copy") > 1, F.lit("repeated_row")),
    )
    return tagged.select(*rides.columns, F.explode(F.array_compact(names)).alias("check_name"))
