"""How far the lift can be trusted: placebo, error margin, debatable choices, product classes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.status import ride_count


def _total(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def placebo_lift(others: DataFrame, baseline: DataFrame, lift: DataFrame) -> DataFrame:
    """Per segment, what the lift formula calls incremental for targets and for customers never targeted.

    ``others`` holds the rides per day and ``cluster`` of customers outside the
    programme. Every one of their days has a baseline, since it counts in it.
    """
    usual = baseline.select("created_date", "cluster", F.bround("avg_rides_per_customer", 0).cast("long").alias("usual"))
    # One baseline row per day and segment: small whatever the number of customers.
    placebo = others.join(F.broadcast(usual), ["created_date", "cluster"]).select(
        "cluster", F.lit("placebo").alias("who"), "rides", F.greatest(F.col("rides") - F.col("usual"), F.lit(0)).alias("more")
    )
    targets = lift.filter(F.col("incremental_rides").isNotNull()).select(
        F.col("assigned_cluster").alias("cluster"), F.lit("target").alias("who"), "rides", F.col("incremental_rides").alias("more")
    )
    sums = []
    for who in ("placebo", "target"):
        own = F.col("who") == who
        sums += [
            F.count_if(own).alias(f"{who}_days"),
            _total(F.when(own, F.col("rides"))).alias(f"{who}_rides"),
            _total(F.when(own, F.col("more"))).alias(f"{who}_incremental"),
        ]
    shares = {f"{who}_share": _share(f"{who}_incremental", f"{who}_rides") for who in ("placebo", "target")}
    return (
        placebo.unionByName(targets)
        .groupBy("cluster")
        .agg(*sums)
        .withColumns(shares)
        .select(
            "cluster",
            *[f"placebo_{c}" for c in ("days", "rides", "incremental", "share")],
            *[f"target_{c}" for c in ("days", "rides", "incremental", "share")],
            (F.col("target_share") - F.col("placebo_share")).alias("excess_share"),
        )
    )


def lift_margins(lift: DataFrame) -> DataFrame:
    """The incremental share per segment and overall (null segment), with a jackknife error over customers.

    Each customer in turn is left out with all their days. The error is null
    for fewer than two customers, or if leaving one out leaves no rides.
    """
    known = lift.filter(F.col("incremental_rides").isNotNull())
    customers = known.groupBy("assigned_cluster", "customer_request_id").agg(
        F.sum("rides").alias("r"), F.sum("incremental_rides").alias("i")
    )
    segments = F.explode(F.array("assigned_cluster", F.lit(None).cast("int"))).alias("assigned_cluster")
    # A row without a customer keeps the overall row there when nothing else is.
    nobody = lift.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("assigned_cluster"),
        F.lit(None).cast("long").alias("customer_request_id"),
        F.lit(0).cast("long").alias("r"),
        F.lit(0).cast("long").alias("i"),
    )
    rows = customers.select(segments, "customer_request_id", "r", "i").unionByName(nobody)
    totals = rows.groupBy(F.col("assigned_cluster").alias("segment")).agg(
        F.count("customer_request_id").alias("customers"),
        F.sum("r").alias("rides"),
        F.sum("i").alias("incremental_rides"),
    )
    # One row per segment.
    each = rows.join(F.broadcast(totals), F.col("assigned_cluster").eqNullSafe(F.col("segment")))
    rest = F.col("rides") - F.col("r")
    without = F.when(
        F.col("customer_request_id").isNotNull() & (rest != 0), (F.col("incremental_rides") - F.col("i")) / rest
    )
    n = F.col("customers")
    return (
        each.groupBy("assigned_cluster", "customers", "rides", "incremental_rides")
        .agg(F.count(without).alias("shares"), F.var_pop(without).alias("spread"))
        .withColumn("incremental_share", _share("incremental_rides", "rides"))
        .withColumn("standard_error", F.when((n >= 2) & (F.col("shares") == n), F.sqrt((n - 1) * F.col("spread"))))
        .select(
            "assigned_cluster",
            "customers",
            "rides",
            "incremental_rides",
            "incremental_share",
            "standard_error",
            (F.col("incremental_share") - 1.96 * F.col("standard_error")).alias("low"),
            (F.col("incremental_share") + 1.96 * F.col("standard_error")).alias("high"),
        )
    )


def lift_under_choices(target_days: DataFrame, customer_days: DataFrame) -> DataFrame:
    """The headline lift under each combination of four choices, all from one pass over the target days.

    ``target_days`` has ``created_date``, ``rides`` and the ``assigned_cluster``
    (null without one); ``customer_days`` has the population's ``created_date``,
    ``rides``, ``cluster`` (null without one) and ``targeted``.
    """
    usual = {}
    for zero, targets in product((True, False), repeat=2):
        counts = F.lit(True)
        if not zero:
            counts = counts & F.col("cluster").isNotNull()
        if not targets:
            counts = counts & ~F.col("targeted")
        usual[zero, targets] = F.avg(F.when(counts, F.col("rides"))).alias(f"usual_{zero}_{targets}")
    baseline = customer_days.groupBy(
        "created_date", F.coalesce("cluster", F.lit(0)).alias("_segment")
    ).agg(*usual.values())
    # One baseline row per day and segment.
    days = target_days.withColumn("_segment", F.coalesce("assigned_cluster", F.lit(0))).join(
        F.broadcast(baseline), ["created_date", "_segment"]
    )
    sums, rows = [], []
    for k, (rounded, clipped, zero, targets) in enumerate(product((True, False), repeat=4)):
        base = F.col(f"usual_{zero}_{targets}")
        counts = base.isNotNull() if zero else base.isNotNull() & F.col("assigned_cluster").isNotNull()
        more = F.col("rides") - (F.bround(base, 0) if rounded else base)
        more = F.greatest(more, F.lit(0.0)) if clipped else more
        sums += [
            F.count_if(counts).alias(f"days_{k}"),
            _total(F.when(counts, F.col("rides"))).alias(f"rides_{k}"),
            _total(F.when(counts, more)).alias(f"more_{k}"),
        ]
        rows.append(
            F.struct(
                F.lit(rounded).alias("rounded"),
                F.lit(clipped).alias("clipped"),
                F.lit(zero).alias("default_zero"),
                F.lit(targets).alias("targets_in_baseline"),
                F.col(f"days_{k}").alias("target_days"),
                F.col(f"rides_{k}").alias("rides"),
                F.col(f"more_{k}").cast("double").alias("incremental_rides"),
            )
        )
    return days.agg(*sums).select(F.inline(F.array(*rows))).withColumn(
        "incremental_share", _share("incremental_rides", "rides")
    )


def lift_per_class(post_rides: DataFrame, lift: DataFrame) -> DataFrame:
    """The lift of the days on which customers rode in each product class.

    A day counts whole in every class ridden that day, so the classes' totals
    add up to more than the overall lift. Case and outer spaces of a class
    don't matter; null is a class of its own.
    """
    ridden = (
        post_rides.groupBy(
            F.to_date("created_date").alias("created_date"),
            "customer_request_id",
            F.lower(F.trim("service_type")).alias("service_type"),
        )
        .agg(F.sum(ride_count()).alias("class_rides"), F.max(ride_count()).alias("_most"))
        .filter(F.col("_most") > 0)
    )
    return (
        lift.join(ridden, ["created_date", "customer_request_id"])
        .groupBy("service_type")
        .agg(
            F.count_distinct("customer_request_id").alias("targets"),
            F.count(F.lit(1)).alias("target_days"),
            *[_total(c).alias(c) for c in ("class_rides", "rides", "incremental_rides", "organic_rides")],
        )
    )
