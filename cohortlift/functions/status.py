"""Status and ride counting rules.

Status values are compared exactly as stored: case, surrounding spaces and
invisible characters all make a value different, and a null status matches
nothing. Dirty variants such as ``delivered`` or ``DELIVERED `` are therefore
*not* delivered; ``status_vocabulary`` and ``ride_quality_report`` expose them.

There are two notions of a request and both are kept on purpose:

* the *status* request used by the behaviour features: the row's status is
  ``DELIVERED`` or ``CANCELLED``;
* the *ride* request used by daily totals and baselines: the row's ``ride``
  value plus one for a cancelled row, where a null ``ride`` makes the whole
  request count null (and so 0 once summed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "DELIVERED"
CANCELLED = "CANCELLED"
# Every clean status value the ride source emits.
KNOWN_STATUSES = ("DELIVERED", "CANCELLED", "PENDING", "EXPIRED", "ACCEPTED", "NO_DRIVER")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivered_flag(status: Column | str = "status") -> Column:
    """1 when the status is exactly ``DELIVERED``, else 0 (null gives 0)."""
    return F.when(_col(status) == F.lit(DELIVERED), F.lit(1)).otherwise(F.lit(0))


def status_request_flag(status: Column | str = "status") -> Column:
    """1 when the status is exactly ``DELIVERED`` or ``CANCELLED``, else 0."""
    return F.when(_col(status).isin(DELIVERED, CANCELLED), F.lit(1)).otherwise(F.lit(0))


def ride_count(ride: Column | str = "ride") -> Column:
    """Completed rides on a row, a null ``ride`` counting 0."""
    return F.coalesce(_col(ride), F.lit(0).cast("bigint"))


def request_count(ride: Column | str = "ride", status: Column | str = "status") -> Column:
    """Requests on a row for daily totals: ``ride`` plus 1 when cancelled.

    A null ``ride`` gives 0, whatever the status, so that summing never turns
    an unknown ride count into a request.
    """
    cancelled = F.when(_col(status) == F.lit(CANCELLED), F.lit(1)).otherwise(F.lit(0))
    return F.when(_col(ride).isNull(), F.lit(0).cast("bigint")).otherwise(_col(ride) + cancelled)
