"""Roll-ups and checks over the lookup view, the roster and the baseline.

All are grouped aggregates with map-side partial aggregation over tables that
are already at the customer-day grain or smaller. Joins are against tables
bounded by the calendar (days x segments) and broadcast, or go through the
planner so adaptive execution can choose.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.functions.status import ride_count
from cohortlift.functions.time import micros_between, ntz, week_start
from cohortlift.operators.attribution import target_copies


def _sum0(c: str) -> Column:
    """Sum over non-null values, 0 when there is none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _share(inc: str, org: str) -> Column:
    total = F.col(inc) + F.col(org)
    return F.when(total != 0, F.col(inc) / total).cast("double")


# -- lift roll-ups ---------------------------------------------------------
def lift_by_cluster_daily(lift: DataFrame) -> DataFrame:
    """Actual, incremental and organic totals per day and segment."""
    return lift.groupBy("created_date", "assigned_cluster").agg(
        F.count(F.lit(1)).alias("target_days"),
        _sum0("rides").alias("rides"),
        _sum0("requests").alias("requests"),
        F.count_if(F.col("incremental_rides").isNull()).alias("no_baseline"),
        _sum0("incremental_rides").alias("incremental_rides"),
        _sum0("organic_rides").alias("organic_rides"),
        _sum0("incremental_requests").alias("incremental_requests"),
        _sum0("organic_requests").alias("organic_requests"),
    )


def target_lift_totals(lift: DataFrame) -> DataFrame:
    """Attributed totals per targeted customer over all post-joining days."""
    return lift.groupBy("customer_request_id").agg(
        F.max("assigned_cluster").cast("int").alias("assigned_cluster"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("incremental_rides").isNull()).alias("no_baseline"),
        F.min("created_date").alias("first_day"),
        F.max("created_date").alias("last_day"),
        _sum0("rides").alias("rides"),
        _sum0("requests").alias("requests"),
        _sum0("incremental_rides").alias("incremental_rides"),
        _sum0("organic_rides").alias("organic_rides"),
        _sum0("incremental_requests").alias("incremental_requests"),
        _sum0("organic_requests").alias("organic_requests"),
    )


def top_incremental_targets(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most incremental rides, ranked 1..k.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps its
    best k), so only k rows per task reach the final merge; the rank is then
    numbered over those k rows.
    """
    order = [F.desc("incremental_rides"), F.asc("customer_request_id")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "customer_request_id",
        "assigned_cluster",
        "incremental_rides",
        "rides",
        "days",
    )


def lift_overall(lift: DataFrame) -> DataFrame:
    """Exactly one row: totals of the run and the incremental share."""
    return lift.agg(
        F.count_distinct("customer_request_id").alias("targets"),
        F.count(F.lit(1)).alias("target_days"),
        _sum0("rides").alias("rides"),
        _sum0("requests").alias("requests"),
        _sum0("incremental_rides").alias("incremental_rides"),
        _sum0("organic_rides").alias("organic_rides"),
        _sum0("incremental_requests").alias("incremental_requests"),
        _sum0("organic_requests").alias("organic_requests"),
    ).withColumn("incremental_share", _share("incremental_rides", "organic_rides"))


def _cohort_totals(grouped) -> DataFrame:
    return grouped.agg(
        F.count_distinct("customer_request_id").alias("targets"),
        F.count(F.lit(1)).alias("target_days"),
        _sum0("rides").alias("rides"),
        _sum0("incremental_rides").alias("incremental_rides"),
        _sum0("organic_rides").alias("organic_rides"),
    )


def lift_by_joining_week(lift: DataFrame) -> DataFrame:
    """Lift per cohort: the Monday-starting week of the joining date."""
    return _cohort_totals(lift.groupBy(week_start("joining_date").alias("cohort_week")))


def lift_weekly_by_cluster(lift: DataFrame) -> DataFrame:
    """Lift per Monday-starting week of the ride and segment."""
    out = _cohort_totals(lift.groupBy(week_start("created_date").alias("week_start"), "assigned_cluster"))
    return out.withColumn("incremental_share", _share("incremental_rides", "organic_rides"))


def lift_by_list(lift: DataFrame, roster: DataFrame) -> DataFrame:
    """Lift per roster list name, names compared exactly as stored.

    A lookup row counts once for every distinct list name its customer was
    enrolled under on the row's joining day.
    """
    lists = roster.select(
        F.col("customer_id").alias("customer_request_id"),
        F.to_date("joining_date").alias("joining_date"),
        "list_name",
    ).filter(F.col("joining_date").isNotNull() & F.col("list_name").isNotNull()).distinct()
    return _cohort_totals(lift.join(lists, ["customer_request_id", "joining_date"], "inner").groupBy("list_name"))


# -- baseline coverage ---------------------------------------------------
def baseline_coverage(target_daily: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per target day: rows matched, lacking their segment's baseline, or dropped."""
    days = baseline.select("created_date").distinct().withColumn("_day", F.lit(True))
    pairs = baseline.select("created_date", F.col("cluster").alias("assigned_cluster")).distinct()
    pairs = pairs.withColumn("_pair", F.lit(True))
    flagged = target_daily.join(F.broadcast(days), "created_date", "left").join(
        F.broadcast(pairs), ["created_date", "assigned_cluster"], "left"
    )
    return flagged.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("target_days"),
        F.count_if(F.col("_day").isNull()).alias("dropped"),
        F.count_if(F.col("_day").isNotNull() & F.col("_pair").isNull()).alias("missing_cluster"),
        F.count_if(F.col("_pair").isNotNull()).alias("matched"),
    )


def baseline_gap_days(baseline: DataFrame, first_day: date, last_day: date, clusters: int = 5) -> DataFrame:
    """Segment-days of a window with no baseline row.

    The calendar grid (days x segments) is generated by exploding two
    sequences, not by a join.
    """
    spark = baseline.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("created_date")
    ).select("created_date", F.explode(F.sequence(F.lit(0), F.lit(clusters - 1))).alias("cluster"))
    pairs = baseline.select("created_date", F.col("cluster").cast("int").alias("cluster")).distinct()
    days = baseline.select("created_date").distinct().withColumn("day_has_any", F.lit(True))
    missing = grid.join(F.broadcast(pairs), ["created_date", "cluster"], "left_anti")
    return missing.join(F.broadcast(days), "created_date", "left").select(
        "created_date",
        F.col("cluster").cast("int").alias("cluster"),
        F.coalesce(F.col("day_has_any"), F.lit(False)).alias("day_has_any"),
    )


# -- roster checks -------------------------------------------------------
def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Customers enrolled with at least two distinct joining dates."""
    return (
        roster.groupBy("customer_id")
        .agg(
            F.count_distinct("joining_date").alias("joining_dates"),
            F.min("joining_date").alias("first_joining"),
            F.max("joining_date").alias("last_joining"),
            F.count_distinct("list_name").alias("list_names"),
            F.count(F.lit(1)).alias("roster_rows"),
        )
        .filter(F.col("joining_dates") >= 2)
    )


def target_ride_periods(window_rides: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per rostered customer: ride copies before, exactly at and after joining.

    Customers without any ride in the window have three zeros.
    """
    counts = target_copies(window_rides, pairs).groupBy("customer_request_id").agg(
        F.count_if(F.col("created_date") < F.col("joining_date")).alias("pre_rows"),
        F.count_if(F.col("created_date") == F.col("joining_date")).alias("at_rows"),
        F.count_if(F.col("created_date") > F.col("joining_date")).alias("post_rows"),
    )
    customers = pairs.select(F.col("customer_id").alias("customer_request_id")).distinct()
    return customers.join(counts, "customer_request_id", "left").select(
        "customer_request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pre_rows", "at_rows", "post_rows")],
    )


def pre_post_daily_rates(window_rides: DataFrame, pairs: DataFrame, start: date, end_exclusive: date) -> DataFrame:
    """Daily ride rates before and after joining, per roster pair.

    Interval lengths are exact in days (fractions kept); a rate is null when
    its interval is empty.
    """
    roster = pairs.select(F.col("customer_id").alias("customer_request_id"), "joining_date")
    sums = (
        target_copies(window_rides, pairs)
        .groupBy("customer_request_id", "joining_date")
        .agg(
            F.sum(F.when(F.col("created_date") < F.col("joining_date"), ride_count())).alias("pre_rides"),
            F.sum(F.when(F.col("created_date") > F.col("joining_date"), ride_count())).alias("post_rides"),
        )
    )
    day_us = F.lit(86_400_000_000.0)
    pre_days = F.greatest(micros_between(ntz(start), "joining_date") / day_us, F.lit(0.0))
    post_days = F.greatest(micros_between("joining_date", ntz(end_exclusive)) / day_us, F.lit(0.0))
    out = roster.join(sums, ["customer_request_id", "joining_date"], "left").select(
        F.col("customer_request_id").alias("customer_id"),
        "joining_date",
        F.coalesce(F.col("pre_rides"), F.lit(0)).cast("bigint").alias("pre_rides"),
        F.coalesce(F.col("post_rides"), F.lit(0)).cast("bigint").alias("post_rides"),
        pre_days.alias("pre_days"),
        post_days.alias("post_days"),
    )
    out = out.withColumns(
        {
            "pre_rate": F.when(F.col("pre_days") > 0, F.col("pre_rides") / F.col("pre_days")),
            "post_rate": F.when(F.col("post_days") > 0, F.col("post_rides") / F.col("post_days")),
        }
    )
    return out.withColumn("rate_change", F.col("post_rate") - F.col("pre_rate"))


def unassigned_targets(
    roster: DataFrame, window_rides: DataFrame, assignments: DataFrame, target_daily: DataFrame
) -> DataFrame:
    """Rostered customers without a segment assignment, with the reason.

    ``no_joining_date``: every joining date is null; ``no_rides``: no ride in
    the target window; otherwise ``no_pre_join_rides``. ``post_join_days``
    counts their daily rows, which carry the default segment.
    """
    customers = roster.groupBy(F.col("customer_id").alias("customer_request_id")).agg(
        F.count("joining_date").alias("_dates")
    )
    unassigned = customers.join(assignments.select("customer_request_id"), "customer_request_id", "left_anti")
    riders = window_rides.select("customer_request_id").distinct().withColumn("_rides", F.lit(True))
    days = target_daily.groupBy("customer_request_id").agg(F.count(F.lit(1)).alias("_days"))
    out = unassigned.join(riders, "customer_request_id", "left").join(days, "customer_request_id", "left")
    reason = (
        F.when(F.col("_dates") == 0, F.lit("no_joining_date"))
        .when(F.col("_rides").isNull(), F.lit("no_rides"))
        .otherwise(F.lit("no_pre_join_rides"))
    )
    return out.select(
        "customer_request_id", reason.alias("reason"), F.coalesce(F.col("_days"), F.lit(0)).cast("bigint").alias("post_join_days")
    )


def cluster_migration(pre: DataFrame, post: DataFrame) -> DataFrame:
    """Segment before and after joining per customer, and whether it moved."""
    a = pre.select("customer_request_id", F.col("assigned_cluster").alias("pre_cluster"))
    b = post.select("customer_request_id", F.col("assigned_cluster").alias("post_cluster"))
    out = a.join(b, "customer_request_id", "full_outer")
    moved = F.when(
        F.col("pre_cluster").isNotNull() & F.col("post_cluster").isNotNull(), F.col("pre_cluster") != F.col("post_cluster")
    )
    return out.select(
        "customer_request_id",
        F.col("pre_cluster").cast("int"),
        F.col("post_cluster").cast("int"),
        moved.alias("moved"),
    )


# -- baseline history ----------------------------------------------------
BASELINE_VALUES = ("total_rides", "total_requests", "unique_customers")


def baseline_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Segment-days whose totals differ between two baseline versions.

    A pair present in only one version counts as changed, with nulls on the
    missing side.
    """
    a = old.select("created_date", "cluster", *[F.col(c).alias(f"old_{c}") for c in BASELINE_VALUES])
    b = new.select("created_date", "cluster", *[F.col(c).alias(f"new_{c}") for c in BASELINE_VALUES])
    joined = a.join(b, ["created_date", "cluster"], "full_outer")
    differs = None
    for c in BASELINE_VALUES:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    cols = ["created_date", F.col("cluster").cast("int").alias("cluster")]
    for c in ("total_rides", "total_requests", "unique_customers"):
        cols += [f"old_{c}", f"new_{c}"]
    return joined.filter(differs).select(*cols)


def window_days(as_of: date, days: int) -> tuple[date, date]:
    """First and last calendar day of a trailing window."""
    return as_of - timedelta(days=days), as_of
