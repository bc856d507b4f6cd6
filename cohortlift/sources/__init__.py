"""Readers, scans and the table store."""

from cohortlift.sources.scans import (
    roster_pairs,
    scan_date_range,
    scan_target_rides,
    scan_trailing_window,
    union_extracts,
)
from cohortlift.sources.store import TableStore, default_store, workspace_root
from cohortlift.sources.tables import (
    ENROLLMENT_SCHEMA,
    FEED_SCHEMA,
    LABEL_SCHEMA,
    PROFILE_SCHEMA,
    RIDE_SCHEMA,
    Tables,
    require_columns,
)

__all__ = [
    "ENROLLMENT_SCHEMA",
    "FEED_SCHEMA",
    "LABEL_SCHEMA",
    "PROFILE_SCHEMA",
    "RIDE_SCHEMA",
    "TableStore",
    "Tables",
    "default_store",
    "require_columns",
    "roster_pairs",
    "scan_date_range",
    "scan_target_rides",
    "scan_trailing_window",
    "union_extracts",
    "workspace_root",
]
