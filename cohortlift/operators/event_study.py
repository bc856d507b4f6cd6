"""Rides of targeted customers against their segment's baseline, by days since joining."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rides_around_joining(
    customer_days: DataFrame, joined: DataFrame, assignments: DataFrame, baseline: DataFrame, first: date, last: date
) -> DataFrame:
    """One row per ``relative_day`` that a customer of ``joined`` has between ``first`` and ``last``.

    ``listed`` counts the customers who have that day, with or without rides;
    ``active`` those with a row in ``customer_days``. Means are over active
    customers; ``mean_difference`` leaves out those without a baseline.
    Customers without an assignment are measured against segment 0.
    """
    # Customers are counted by joining day first, so the days are listed once for each of these.
    by_day = joined.groupBy("joining_day").agg(F.count("*").alias("customers"))
    days = by_day.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    relative = F.datediff("day", "joining_day").alias("relative_day")
    listed = days.groupBy(relative).agg(F.sum("customers").alias("listed"))
    clusters = assignments.select("customer_request_id", F.col("assigned_cluster").alias("cluster"))
    active = customer_days.join(joined, "customer_request_id").join(clusters, "customer_request_id", "left")
    active = active.withColumn("cluster", F.coalesce("cluster", F.lit(0)))
    expected = baseline.select("created_date", "cluster", "avg_rides_per_customer")
    active = active.join(expected, ["created_date", "cluster"], "left").withColumnRenamed("created_date", "day")
    active = active.groupBy(relative).agg(
        F.count("*").alias("active"),
        F.avg("rides").alias("mean_rides"),
        F.avg(F.col("rides") - F.col("avg_rides_per_customer")).alias("mean_difference"),
    )
    found = listed.join(active, "relative_day", "left")
    return found.withColumn("active", F.coalesce("active", F.lit(0))).select(
        "relative_day", "listed", "active", "mean_rides", "mean_difference"
    )
