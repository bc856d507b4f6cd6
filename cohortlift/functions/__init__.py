"""Column expressions shared by the operators."""

from cohortlift.functions.status import (
    CANCELLED,
    DELIVERED,
    KNOWN_STATUSES,
    delivered_flag,
    ride_count,
    request_count,
    status_request_flag,
)
from cohortlift.functions.time import (
    day_of,
    elapsed_days,
    format_day,
    hours_between,
    ntz,
    week_start,
)

__all__ = [
    "CANCELLED",
    "DELIVERED",
    "KNOWN_STATUSES",
    "day_of",
    "delivered_flag",
    "elapsed_days",
    "format_day",
    "hours_between",
    "ntz",
    "ride_count",
    "request_count",
    "status_request_flag",
    "week_start",
]
