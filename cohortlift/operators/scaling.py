"""Feature scalers written as column arithmetic over one-row statistics.

Both follow the conventions the segment model was built with rather than
MLlib's: standardisation divides by the *population* deviation and maps a
constant feature to 0; min-max scaling treats a zero range as 1 and never
clips, so values outside the fitted range fall below 0 or above 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.scalars import with_one_row
from cohortlift.operators.features import FEATURES
from cohortlift.operators.outliers import feature_stats


def standardize(
    df: DataFrame,
    cols: Sequence[str] = FEATURES,
    prefix: str = "z_",
    keep: Sequence[str] = ("customer_request_id",),
    stats: DataFrame | None = None,
) -> DataFrame:
    """``z_<c> = (x - mean) / sd`` over ``df`` itself (or given ``stats``)."""
    stats = stats if stats is not None else feature_stats(df, cols)
    out = with_one_row(df, stats, "_stats")
    z = {
        f"{prefix}{c}": F.when(
            F.col(f"_stats.sd_{c}") > 0, (F.col(c) - F.col(f"_stats.mean_{c}")) / F.col(f"_stats.sd_{c}")
        ).otherwise(F.lit(0.0))
        for c in cols
    }
    return out.withColumns(z).select(*keep, *z.keys())


def minmax_bounds(fit_on: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row: ``min_<c>`` and ``max_<c>`` over the fitting rows."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"), F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    return fit_on.agg(*aggs)


def minmax_scale(
    df: DataFrame,
    bounds: DataFrame,
    cols: Sequence[str] = FEATURES,
    prefix: str = "s_",
    keep: Sequence[str] = ("customer_request_id",),
) -> DataFrame:
    """``s_<c> = (x - min) / (max - min)``, a zero range dividing by 1."""
    out = with_one_row(df, bounds, "_bounds")
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"_bounds.min_{c}"), F.col(f"_bounds.max_{c}")
        scaled[f"{prefix}{c}"] = (F.col(c) - lo) / F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    return out.withColumns(scaled).select(*keep, *scaled.keys())
