"""Clean the ride extract: one row per request, with status spellings resolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.status import CANCELLED, KNOWN_STATUSES


def clean_status(status: Column | str = "status") -> Column:
    """The known status with the same ASCII letters, whatever their case and what stands between; else null."""
    letters = F.upper(F.regexp_replace(status, "[^A-Za-z]", ""))
    known = F.when(letters == "CANCELED", F.lit(CANCELLED))
    for name in KNOWN_STATUSES:
        known = known.when(letters == name.replace("_", ""), F.lit(name))
    return known


def clean_rides(rides: DataFrame) -> DataFrame:
    """One row per dated request, with a clean status. Rows with one ``request_id`` are copies of each other."""
    dated = rides.filter(F.col("created_date").isNotNull())
    return dated.dropDuplicates(["request_id"]).withColumn("status", clean_status())


def undated_requests(rides: DataFrame) -> DataFrame:
    """Requests without a date, once each, as they came."""
    return rides.filter(F.col("created_date").isNull()).dropDuplicates(["request_id"])
