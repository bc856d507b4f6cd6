"""The six stages of the daily lift run, as DataFrame functions.

1. ``population_snapshot``: rides of the trailing window.
2. ``segment_population``: features, outlier filter, standardisation, k-means.
3. ``assign_targets``: pre-joining features of targeted customers, nearest
   segment profile.
4. ``target_daily_activity``: post-joining rides and requests per day.
5. ``cluster_daily_baseline``: segment averages per active customer and day.
6. ``attribute_lift``: incremental and organic split against the baseline.

Each stage takes and returns DataFrames; ``plans.daily`` chains them through
the table store.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.operators import attribution as attr
from cohortlift.operators.clustering import (
    KMeansResult,
    collect_centres,
    fit_kmeans,
    nearest_label,
)
from cohortlift.operators.features import (
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    PROFILE_COLUMNS,
    TARGET_FEATURE_COLUMNS,
    customer_features,
    features_from_daily,
    latest_instant,
)
from cohortlift.operators.outliers import flag_outliers
from cohortlift.operators.scaling import minmax_bounds, minmax_scale, standardize
from cohortlift.plans.config import DEFAULT_RUN, RunConfig
from cohortlift.sources.scans import roster_pairs, scan_date_range, scan_trailing_window
from cohortlift.sources.store import materialized, workspace_root
from cohortlift.sources.tables import require_columns

log = logging.getLogger(__name__)

Z_FEATURES = tuple(f"z_{c}" for c in FEATURES)
S_FEATURES = tuple(f"s_{c}" for c in FEATURES)


# -- 1. snapshot ----------------------------------------------------------
def population_snapshot(rides: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Rides of the population window, repeats kept, values unchanged."""
    return scan_trailing_window(rides, config.as_of, config.window_days)


# -- 2. segmentation -----------------------------------------------------
def population_features(snapshot: DataFrame) -> DataFrame:
    """Behaviour features of every customer in the snapshot."""
    return customer_features(snapshot)


def population_outliers(features: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """``customer_request_id``, ``max_abs_z`` and ``is_outlier`` per customer."""
    return flag_outliers(features, FEATURES, config.z_threshold).select(
        "customer_request_id", "max_abs_z", "is_outlier"
    )


def survivors(features: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Feature rows of customers the outlier filter keeps."""
    flagged = flag_outliers(features, FEATURES, config.z_threshold)
    return flagged.filter(~F.col("is_outlier")).drop("max_abs_z", "is_outlier")


def standardized_features(
    features: DataFrame, config: RunConfig = DEFAULT_RUN, keep: tuple[str, ...] = ("customer_request_id",)
) -> DataFrame:
    """``z_`` columns of the survivors, refitted on the survivors only."""
    return standardize(survivors(features, config), FEATURES, "z_", keep=keep)


@dataclass
class Segmentation:
    """Result of the segmentation stage."""

    labelled: DataFrame
    summary: DataFrame
    fit: KMeansResult
    dropped: int
    kept: int


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Mean of every numeric feature column per segment, raw units, id excluded."""
    return labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in PROFILE_COLUMNS]).select(
        F.col("cluster").cast("int"), *PROFILE_COLUMNS
    )


def segment_population(snapshot: DataFrame, config: RunConfig = DEFAULT_RUN) -> Segmentation:
    """Fit the segments on a population snapshot.

    Features are checkpointed to the shared checkpoint folder before the
    iterative fit so that every k-means pass reads materialised rows instead
    of replaying the scan, and a lost executor recomputes from the checkpoint.
    """
    spark = snapshot.sparkSession
    workspace_root(spark)
    if snapshot.isEmpty():
        raise ValueError("the population snapshot is empty; nothing to segment")
    features = population_features(snapshot).checkpoint()
    flagged = flag_outliers(features, FEATURES, config.z_threshold)
    counts = flagged.agg(
        F.count_if(F.col("is_outlier")).alias("dropped"), F.count_if(~F.col("is_outlier")).alias("kept")
    ).collect()[0]
    kept = flagged.filter(~F.col("is_outlier")).drop("max_abs_z", "is_outlier")
    z = standardize(kept, FEATURES, "z_", keep=FEATURE_TABLE_COLUMNS).checkpoint()
    fit = fit_kmeans(
        z.select(*Z_FEATURES), Z_FEATURES, config.k, config.seed, config.starts, rows=int(counts["kept"])
    )
    labelled = z.select(*FEATURE_TABLE_COLUMNS, nearest_label(Z_FEATURES, fit.centres).cast("int").alias("cluster"))
    log.info("outlier filter dropped %d customers and kept %d", counts["dropped"], counts["kept"])
    return Segmentation(labelled, cluster_summary(labelled), fit, int(counts["dropped"]), int(counts["kept"]))


# -- 3. target assignment ------------------------------------------------
def target_window(rides: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Rides from the programme start through the run date."""
    return scan_date_range(rides, config.programme_start, config.as_of)


def target_copies(rides: DataFrame, roster: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Target-window rides, one copy per roster pair of their customer."""
    return attr.target_copies(target_window(rides, config), roster_pairs(roster))


def target_grain(rides: DataFrame, roster: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Programme-window copies summed per (customer, day, pre/post period)."""
    return attr.target_day_grain(target_copies(rides, roster, config))


def pre_features_from_grain(grain: DataFrame) -> DataFrame:
    """Features from the pre-joining part of the grain.

    Recency counts from the latest pre-joining ride of any target.
    """
    pre = grain.filter(F.col("period") == "pre")
    return features_from_daily(pre, latest_instant(pre))


def post_daily_from_grain(grain: DataFrame, assignments: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Post-joining daily totals from the grain, tagged with the assigned segment."""
    post = grain.filter(F.col("period") == "post").select(
        "created_date", "customer_request_id", "rides", "requests", "joining_ts"
    )
    return attr.finish_target_daily(post, assignments, config.default_cluster)


def target_pre_features(rides: DataFrame, roster: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Features of targeted customers from their rides before joining."""
    return pre_features_from_grain(materialized(target_grain(rides, roster, config)))


def scaled_profiles(profiles: DataFrame) -> tuple[DataFrame, list]:
    """Min-max bounds of the profiles and the profiles scaled by them."""
    bounds = minmax_bounds(profiles, FEATURES)
    centres = collect_centres(minmax_scale(profiles, bounds, FEATURES, "s_", keep=("cluster",)), S_FEATURES)
    return bounds, centres


def assign_to_profiles(features: DataFrame, profiles: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Add ``assigned_cluster``: the nearest profile in min-max space."""
    bounds, centres = scaled_profiles(profiles)
    scaled = minmax_scale(features, bounds, FEATURES, "s_", keep=keep)
    return scaled.select(*keep, nearest_label(S_FEATURES, centres).cast("int").alias("assigned_cluster"))


def assign_targets(
    rides: DataFrame, roster: DataFrame, profiles: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Each targeted customer's pre-joining features and nearest segment."""
    features = target_pre_features(rides, roster, config)
    return assign_to_profiles(features, profiles, TARGET_FEATURE_COLUMNS)


# -- 4. target daily totals ---------------------------------------------
def target_daily_activity(
    rides: DataFrame, roster: DataFrame, assignments: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Post-joining rides and requests per day and targeted customer."""
    require_columns(assignments, {"assigned_cluster": T.IntegerType()}, "target assignments")
    require_columns(rides, {"customer_request_id": T.LongType()}, "rides")
    return post_daily_from_grain(target_grain(rides, roster, config), assignments, config)


def assign_and_total(
    rides: DataFrame, roster: DataFrame, profiles: DataFrame, config: RunConfig = DEFAULT_RUN
) -> tuple[DataFrame, DataFrame]:
    """Assignments and post-joining daily totals from one pass over the window.

    Both come from the same (customer, day, period) grain, so the window is
    scanned and joined to the roster once. The grain (targeted customer-days,
    far smaller than the window) is checkpointed to the shared checkpoint
    folder so both branches read it instead of recomputing it.
    """
    grain = materialized(target_grain(rides, roster, config))
    assigned = assign_to_profiles(pre_features_from_grain(grain), profiles, TARGET_FEATURE_COLUMNS)
    return assigned, post_daily_from_grain(grain, assigned, config)


# -- 5. baseline ---------------------------------------------------------
def cluster_daily_baseline(snapshot: DataFrame, labels: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Segment baseline over the given population rows."""
    return attr.cluster_daily_baseline(snapshot, labels, config.default_cluster)


# -- 6. attribution ------------------------------------------------------
def attribute_lift(target_daily: DataFrame, baseline: DataFrame) -> DataFrame:
    """The lookup view: target days with rounded baselines and the split.

    ``baseline`` is read twice, so pass a stored one.
    """
    return attr.split_lift(target_daily, baseline)


def empty_assignments(spark) -> DataFrame:
    """An empty, correctly typed assignment table."""
    return spark.createDataFrame([], "customer_request_id bigint, assigned_cluster int")
