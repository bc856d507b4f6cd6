"""Compare targeted customers with others who rode equally often before the same day.

Any customer could be a control for any joining day. Their rides before and
after a day are sliding sums, which change only on a few days around each day
with rides. So customers are counted where they change from one sum to another,
and running totals over these changes give the controls of every day at once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.functions.status import ride_count

PRIOR_DAYS = 56
LATER_DAYS = 28
#: Before every ride: here all customers have ridden nothing yet.
BEGINNING = date(1900, 1, 1)


def first_joining_days(roster: DataFrame) -> DataFrame:
    """Calendar date on which each customer joined first; customers without a date are left out."""
    joined = roster.where(F.col("joining_date").isNotNull()).groupBy(F.col("customer_id").alias("customer_request_id"))
    return joined.agg(F.to_date(F.min("joining_date")).alias("joining_day"))


def customer_rides(rides: DataFrame) -> DataFrame:
    """Rides per customer and ``day``; undated rows keep their customer, with a null day."""
    days = rides.groupBy("customer_request_id", F.to_date("created_date").alias("day"))
    return days.agg(F.sum(ride_count()).alias("rides"))


def _rides_between(first: int, last: int) -> F.Column:
    """Sum of ``rides`` from ``first`` to ``last`` days after joining."""
    since = F.datediff("day", "joining_day")
    return F.coalesce(F.sum(F.when(since.between(first, last), F.col("rides"))), F.lit(0))


def _control_changes(days: DataFrame) -> DataFrame:
    """Changes in how many controls have ``prior_rides`` on ``day``, and in their later rides."""

    def change(after: int, prior: int, later: int) -> F.Column:
        rides = F.col("rides")
        return F.struct(
            F.date_add("day", after).alias("day"), (rides * prior).alias("prior"), (rides * later).alias("later")
        )

    # A ride counts as earlier for the joining days behind it, as later for those in front.
    each = F.array(change(1, 1, 0), change(PRIOR_DAYS + 1, -1, 0), change(-LATER_DAYS, 0, 1), change(0, 0, -1))
    moves = days.where("day is not null and rides != 0").select("customer_request_id", F.inline(each))
    moves = moves.groupBy("customer_request_id", "day").agg(F.sum("prior").alias("prior"), F.sum("later").alias("later"))
    so_far = Window.partitionBy("customer_request_id").orderBy("day")
    moves = moves.select(
        "day", "prior", "later", F.sum("prior").over(so_far).alias("prior_now"), F.sum("later").over(so_far).alias("later_now")
    )
    left = F.struct(
        (F.col("prior_now") - F.col("prior")).alias("prior_rides"),
        F.lit(-1).alias("controls"),
        (F.col("later") - F.col("later_now")).alias("later_rides"),
    )
    entered = F.struct(
        F.col("prior_now").alias("prior_rides"), F.lit(1).alias("controls"), F.col("later_now").alias("later_rides")
    )
    moves = moves.select("day", F.inline(F.array(left, entered)))
    everyone = days.agg(F.countDistinct("customer_request_id").alias("controls")).select(
        F.lit(BEGINNING).alias("day"), F.lit(0).alias("prior_rides"), "controls", F.lit(0).alias("later_rides")
    )
    changes = moves.unionByName(everyone).groupBy("prior_rides", "day")
    return changes.agg(F.sum("controls").alias("controls"), F.sum("later_rides").alias("later_rides"))


def matched_lift(days: DataFrame, roster: DataFrame, last_day: date) -> DataFrame:
    """Later rides of targets and controls by joining day and number of rides before it.

    ``days`` are ``customer_rides``; it is read three times. Targets joined by
    ``last_day``, so that their later days are complete. Controls never were on the
    roster. Means over no controls are null.
    """
    targets = days.join(first_joining_days(roster).where(F.col("joining_day") <= F.lit(last_day)), "customer_request_id")
    targets = targets.groupBy("customer_request_id", "joining_day").agg(
        _rides_between(-PRIOR_DAYS, -1).alias("prior_rides"), _rides_between(1, LATER_DAYS).alias("later")
    )
    groups = targets.groupBy("prior_rides", F.col("joining_day").alias("day")).agg(
        F.count("*").alias("targets"), F.avg("later").alias("target_rides")
    )
    listed = roster.select(F.col("customer_id").alias("customer_request_id")).distinct()
    changes = _control_changes(days.join(listed, "customer_request_id", "left_anti"))
    # At most one row for each day and kind in every partition.
    until = Window.partitionBy("prior_rides").orderBy("day")
    both = changes.unionByName(groups, allowMissingColumns=True)
    both = both.withColumn("controls", F.coalesce(F.sum("controls").over(until), F.lit(0)))
    both = both.withColumn("control_rides", F.sum("later_rides").over(until) / F.nullif("controls", F.lit(0)))
    return both.where("targets is not null").select(
        F.col("day").alias("joining_day"),
        "prior_rides",
        "targets",
        "controls",
        "target_rides",
        "control_rides",
        (F.col("target_rides") - F.col("control_rides")).alias("lift"),
    )
