"""Runnable jobs: each reads a tables folder and returns its result table.

Every job has the signature ``job(spark, tables_dir, config=DEFAULT_RUN,
store=None)``. Jobs that produce a stored table write it through a
:class:`~cohortlift.sources.store.TableStore` (a fresh one under the shared
checkpoint folder unless one is passed) and return the stored table, so the
caller reads committed rows rather than replaying the whole plan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.functions.time import ntz
from cohortlift.operators import quality as Q
from cohortlift.operators import reports as R
from cohortlift.operators.approx import approx_cluster_daily_customers as approx_customers
from cohortlift.operators.approx import feature_quantiles, grouped_quantiles
from cohortlift.operators.attribution import attach_segment, baseline_from_customer_days, customer_day_totals
from cohortlift.operators.clustering import (
    centre_distances,
    cluster_fit_quality,
    collect_centres,
    lloyd_refit,
    nearest_label,
    profile_drift,
)
from cohortlift.operators.features import (
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    PROFILE_COLUMNS,
    features_from_daily,
    latest_instant,
)
from cohortlift.operators.features import customer_daily_activity as daily_activity
from cohortlift.operators.outliers import feature_stats
from cohortlift.operators.outliers import outlier_counts as count_outliers
from cohortlift.operators.scaling import minmax_scale, standardize
from cohortlift.sources.cleaning import clean_rides, undated_requests
from cohortlift.sources.feed import (
    current_state,
    late_messages,
    merge_current_state,
    parse_messages,
    quarantined_messages,
    valid_messages,
)
from cohortlift.plans import pipeline as P
from cohortlift.plans.config import DEFAULT_RUN, RunConfig
from cohortlift.sources.scans import ride_history, roster_pairs, scan_date_range, scan_target_rides
from cohortlift.sources.store import TableStore, default_store, materialized
from cohortlift.sources.tables import RIDE_SCHEMA, Tables, require_columns


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store if store is not None else default_store(spark)


# -- sources -------------------------------------------------------------
def date_range_scan(
    spark: SparkSession, tables_dir: str, start_date: str = "2024-02-10", finish_date: str = "2024-03-09"
) -> DataFrame:
    """Rides created between two calendar dates, both whole."""
    return scan_date_range(Tables(spark, tables_dir).rides(), start_date, finish_date)


def roster_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, joining date) pairs of the roster, null dates kept."""
    return roster_pairs(Tables(spark, tables_dir).roster(), keep_null_dates=True)


def target_rides_scan(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Rides of rostered customers from the programme start through the run date."""
    t = Tables(spark, tables_dir)
    return scan_target_rides(t.rides(), t.roster(), config.programme_start, config.as_of)


def ride_requests_load(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the raw extract under its declared schema into a day-partitioned table.

    Fails when a required column is missing or mistyped; other columns pass
    through unchanged. Rows without a date go to the null-day partition. Rows
    are gathered by day before writing, so each day has few, evenly sized files.
    """
    raw = Tables(spark, tables_dir).read("ride_requests")
    require_columns(raw, {f.name: f.dataType for f in RIDE_SCHEMA.fields if f.name in ("customer_request_id", "created_date", "status", "ride")}, "ride_requests")
    declared = [f.name for f in RIDE_SCHEMA.fields if f.name in raw.columns]
    extra = [c for c in raw.columns if c not in declared]
    loaded = raw.select(*declared, *extra, F.to_date("created_date").alias("ride_day"))
    by_day = loaded.hint("rebalance", F.col("ride_day"))
    return _store(spark, store).replace("rides", by_day, partition_by=("ride_day",), max_records_per_file=0)


def ride_requests_clean(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return one clean row per dated request; undated requests go to a quarantine table."""
    store = _store(spark, store)
    rides = Tables(spark, tables_dir).rides()
    store.replace("undated_requests", undated_requests(rides))
    return store.replace("clean_rides", clean_rides(rides))


def population_snapshot(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Store and return the population window of the run date.

    An empty window leaves a previously stored snapshot in place.
    """
    store = _store(spark, store)
    snapshot = P.population_snapshot(Tables(spark, tables_dir).rides(), config)
    stored = store.replace("population_snapshot", snapshot, max_records_per_file=config.batch_rows, skip_if_empty=True)
    if stored is None:
        return store.read("population_snapshot") if store.has("population_snapshot") else snapshot.limit(0)
    return stored


# -- features and segments ----------------------------------------------
def _features(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    return P.population_features(P.population_snapshot(Tables(spark, tables_dir).rides(), config))


def _stored_features(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    """Features for jobs that pass over them more than once."""
    return materialized(_features(spark, tables_dir, config))


def population_features(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Behaviour features per customer over the population window."""
    return _features(spark, tables_dir, config)


def customer_daily_activity(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Activity per customer and day over the population window."""
    snapshot = P.population_snapshot(Tables(spark, tables_dir).rides(), config)
    return daily_activity(snapshot).select(
        "customer_request_id", "created_date", "row_count", "delivered", "status_requests", "rides", "requests"
    )


def population_outliers(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers whose features lie beyond the z-score threshold."""
    return P.population_outliers(_stored_features(spark, tables_dir, config), config)


def outlier_counts(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers flagged and kept by the outlier filter, per feature and overall."""
    return count_outliers(_stored_features(spark, tables_dir, config), FEATURES, config.z_threshold)


def standardized_features(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Standardised clustering features of the outlier filter's survivors."""
    return P.standardized_features(_stored_features(spark, tables_dir, config), config)


def segment_population(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Fit the segments, store labels and per-segment means, return the labels."""
    store = _store(spark, store)
    seg = P.segment_population(P.population_snapshot(Tables(spark, tables_dir).rides(), config), config)
    labelled = store.replace("clustered_results", seg.labelled)
    store.replace("cluster_summary", seg.summary)
    store.replace(
        "outlier_report",
        spark.createDataFrame([(config.as_of, seg.dropped, seg.kept)], "as_of date, dropped bigint, kept bigint"),
    )
    return labelled


def kmeans_restart_costs(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Cost of each k-means start behind the segmentation, and which was kept."""
    seg = P.segment_population(P.population_snapshot(Tables(spark, tables_dir).rides(), config), config)
    rows = [(r["start"], r["seed"], r["cost"], r["iterations"], r["clusters"], r["kept"]) for r in seg.fit.starts]
    return spark.createDataFrame(
        rows, "start int, seed int, cost double, iterations int, clusters int, kept boolean"
    )


# -- targets -------------------------------------------------------------
def assign_targets(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Store and return each targeted customer's nearest stored segment profile.

    No target rows leaves a previously stored assignment table in place.
    """
    store = _store(spark, store)
    t = Tables(spark, tables_dir)
    assigned = P.assign_targets(t.rides(), t.roster(), t.profiles(), config)
    stored = store.replace("target_assignments", assigned, skip_if_empty=True)
    if stored is None:
        return store.read("target_assignments") if store.has("target_assignments") else assigned
    return stored


def _assignments(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.assign_targets(t.rides(), t.roster(), t.profiles(), config)


def minmax_target_features(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Targets' pre-joining features rescaled into the profiles' range."""
    t = Tables(spark, tables_dir)
    features = P.target_pre_features(t.rides(), t.roster(), config)
    bounds, _ = P.scaled_profiles(t.profiles())
    return minmax_scale(features, bounds, FEATURES, "s_")


def target_cluster_distances(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Every target's distance to each stored profile, ranked nearest first."""
    t = Tables(spark, tables_dir)
    features = P.target_pre_features(t.rides(), t.roster(), config)
    bounds, centres = P.scaled_profiles(t.profiles())
    scaled = minmax_scale(features, bounds, FEATURES, "s_")
    return centre_distances(scaled, P.S_FEATURES, centres)


def target_daily_activity(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Store and return post-joining daily totals per targeted customer."""
    store = _store(spark, store)
    daily = _target_daily(spark, tables_dir, config)
    stored = store.replace("target_daily", daily, max_records_per_file=config.batch_rows, skip_if_empty=True)
    if stored is None:
        return store.read("target_daily") if store.has("target_daily") else daily
    return stored


def _target_daily(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.assign_and_total(t.rides(), t.roster(), t.profiles(), config)[1]


# -- baseline and lift ---------------------------------------------------
def _baseline(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.cluster_daily_baseline(P.population_snapshot(t.rides(), config), t.labels(), config)


def cluster_daily_baseline(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Store and return the segment baseline of the population window."""
    return _store(spark, store).replace(
        "cluster_daily_baseline", _baseline(spark, tables_dir, config), max_records_per_file=config.batch_rows
    )


def _stored_baseline(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    """The baseline (one row per day and segment) for jobs that read it more than once."""
    return materialized(_baseline(spark, tables_dir, config))


def _lift(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    return P.attribute_lift(_target_daily(spark, tables_dir, config), _stored_baseline(spark, tables_dir, config))


def attribute_lift(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Store and return the lookup view: the organic / incremental split."""
    return _store(spark, store).replace("lookup_view", _lift(spark, tables_dir, config))


# -- lift reports ----------------------------------------------------------
def lift_by_cluster_daily(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lift split rolled up to segment and day."""
    return R.lift_by_cluster_daily(_lift(spark, tables_dir, config))


def target_lift_totals(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Attributed totals per targeted customer."""
    return R.target_lift_totals(_lift(spark, tables_dir, config))


def top_incremental_targets(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, k: int = 100
) -> DataFrame:
    """The customers with the most incremental rides since joining."""
    return R.top_incremental_targets(R.target_lift_totals(_lift(spark, tables_dir, config)), k)


def lift_overall(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Headline totals of the run and the share called incremental."""
    return R.lift_overall(_lift(spark, tables_dir, config))


def lift_by_joining_week(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lift per joining-week cohort."""
    return R.lift_by_joining_week(_lift(spark, tables_dir, config))


def lift_weekly_by_cluster(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lift per week of ride and segment."""
    return R.lift_weekly_by_cluster(_lift(spark, tables_dir, config))


def lift_by_list(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lift per roster list name."""
    return R.lift_by_list(_lift(spark, tables_dir, config), Tables(spark, tables_dir).roster())


def baseline_coverage(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Every target day classified as matched, lacking its segment, or dropped."""
    return R.baseline_coverage(_target_daily(spark, tables_dir, config), _stored_baseline(spark, tables_dir, config))


def baseline_gap_days(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Segment-days of the population window without a baseline."""
    first, last = R.window_days(config.as_of, config.window_days)
    return R.baseline_gap_days(_stored_baseline(spark, tables_dir, config), first, last, config.k)


# -- roster and target checks ---------------------------------------------
def roster_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rostered customers with more than one joining date."""
    return R.roster_conflicts(Tables(spark, tables_dir).roster())


def target_ride_periods(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Ride copies before, at and after joining per rostered customer."""
    t = Tables(spark, tables_dir)
    return R.target_ride_periods(P.target_window(t.rides(), config), roster_pairs(t.roster()))


def pre_post_daily_rates(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Daily ride rate before and after joining per roster pair."""
    t = Tables(spark, tables_dir)
    end = config.as_of + timedelta(days=1)
    return R.pre_post_daily_rates(P.target_window(t.rides(), config), roster_pairs(t.roster()), config.programme_start, end)


def unassigned_targets(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Rostered customers with no segment from their pre-joining history."""
    t = Tables(spark, tables_dir)
    assignments, daily = P.assign_and_total(t.rides(), t.roster(), t.profiles(), config)
    return R.unassigned_targets(t.roster(), P.target_window(t.rides(), config), assignments, daily)


def target_cluster_migration(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Segment each target resembled before joining and after."""
    t = Tables(spark, tables_dir)
    grain = materialized(P.target_grain(t.rides(), t.roster(), config))
    post_grain = grain.filter(F.col("period") == "post")
    pre = P.assign_to_profiles(P.pre_features_from_grain(grain), t.profiles(), ("customer_request_id",))
    post_features = features_from_daily(post_grain, latest_instant(post_grain))
    post = P.assign_to_profiles(post_features, t.profiles(), ("customer_request_id",))
    return R.cluster_migration(pre, post)


# -- segment diagnostics ----------------------------------------------------
def segment_summary_from_labels(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per-segment mean profiles from current features and stored labels."""
    t = Tables(spark, tables_dir)
    kept = P.survivors(_stored_features(spark, tables_dir, config), config)
    labelled = kept.join(t.labels(), "customer_request_id", "inner")
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in PROFILE_COLUMNS]
    ).select(F.col("cluster").cast("int"), "customers", *PROFILE_COLUMNS)


def segment_fit_quality(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Size and tightness of the stored segments on today's standardised features."""
    z = P.standardized_features(_stored_features(spark, tables_dir, config), config)
    return cluster_fit_quality(z, Tables(spark, tables_dir).labels(), P.Z_FEATURES)


def segment_label_drift(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Freshly fitted segments cross-tabulated against the stored labels.

    ``stored_cluster`` is null for survivors without a stored label;
    ``share_of_fresh`` is the cell's share of its fresh segment.
    """
    seg = P.segment_population(P.population_snapshot(Tables(spark, tables_dir).rides(), config), config)
    stored = Tables(spark, tables_dir).labels().withColumnRenamed("cluster", "stored_cluster")
    cells = (
        seg.labelled.select("customer_request_id", F.col("cluster").alias("fresh_cluster"))
        .join(stored, "customer_request_id", "left")
        .groupBy("fresh_cluster", "stored_cluster")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    sizes = cells.groupBy("fresh_cluster").agg(F.sum("customers").alias("_size"))
    return cells.join(F.broadcast(sizes), "fresh_cluster").select(
        F.col("fresh_cluster").cast("int"),
        F.col("stored_cluster").cast("int"),
        "customers",
        (F.col("customers") / F.col("_size")).alias("share_of_fresh"),
    )


def _refitted(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    """Surviving customers' features with their segment, refitted from the stored profiles."""
    t = Tables(spark, tables_dir)
    kept = materialized(P.survivors(_stored_features(spark, tables_dir, config), config))
    stats = feature_stats(kept, FEATURES)
    z = standardize(kept, FEATURES, "z_", keep=FEATURE_TABLE_COLUMNS, stats=stats).checkpoint()
    start = collect_centres(standardize(t.profiles(), FEATURES, "z_", keep=("cluster",), stats=stats), P.Z_FEATURES)
    centres, _ = lloyd_refit(z, P.Z_FEATURES, start, config.max_iter)
    return z.select(*FEATURE_TABLE_COLUMNS, nearest_label(P.Z_FEATURES, centres).cast("int").alias("cluster"))


def segment_refit_warm_start(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Refit the segments from the stored profiles so labels keep their meaning.

    Profiles are standardised with the survivors' own means and deviations and
    used as labelled starting centres; Lloyd rounds run until no customer
    changes label. Stores the refitted labels and per-segment raw means.
    """
    store = _store(spark, store)
    labelled = _refitted(spark, tables_dir, config)
    labels = store.replace("refit_labels", labelled.select("customer_request_id", "cluster"))
    store.replace("refit_profiles", P.cluster_summary(labelled))
    return labels


def segment_profile_drift(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """How far each refitted segment's feature means have moved from its stored profile."""
    return profile_drift(_refitted(spark, tables_dir, config), Tables(spark, tables_dir).profiles(), FEATURES)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Approximate quantiles of each clustering feature over the population."""
    return feature_quantiles(_features(spark, tables_dir, config), FEATURES)


def approx_target_daily_rides_quantiles(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Approximate median and 90th percentile of targets' daily rides per segment."""
    out = grouped_quantiles(_target_daily(spark, tables_dir, config), "assigned_cluster", "rides", (0.5, 0.9))
    return out.select("assigned_cluster", "q", F.col("rides_q").cast("bigint"), "n")


# -- baseline variants ------------------------------------------------------
def cluster_daily_baseline_non_targets(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Segment baseline without any rostered customer's rows.

    Rostered customers are removed from the customer-day totals, not from single rides.
    """
    t = Tables(spark, tables_dir)
    targets = t.roster().select(F.col("customer_id").alias("customer_request_id")).distinct()
    days = customer_day_totals(P.population_snapshot(t.rides(), config))
    others = days.join(targets, "customer_request_id", "left_anti")
    return baseline_from_customer_days(attach_segment(others, t.labels(), config.default_cluster))


def approx_cluster_daily_customers(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Segment-day rides with an approximate count of active customers."""
    t = Tables(spark, tables_dir)
    return approx_customers(P.population_snapshot(t.rides(), config), t.labels(), config.default_cluster)


def _baseline_as_known(rides: DataFrame, labels: DataFrame, config: RunConfig, ingested_before=None) -> DataFrame:
    if ingested_before is not None:
        rides = rides.filter(F.col("ingested_at") < ntz(ingested_before))
    return P.cluster_daily_baseline(P.population_snapshot(rides, config), labels, config)


def baseline_restatement(
    spark: SparkSession,
    tables_dir: str,
    config: RunConfig = DEFAULT_RUN.at("2024-06-20"),
    first_known: datetime = datetime(2024, 6, 21, 2, 0),
) -> DataFrame:
    """Baselines of a past run that changed because rows arrived afterwards.

    The old version uses only rows ingested before ``first_known`` (when the
    run first computed it); the new version uses every row.
    """
    t = Tables(spark, tables_dir)
    rides, labels = t.rides(), t.labels()
    return R.baseline_changes(
        _baseline_as_known(rides, labels, config, first_known), _baseline_as_known(rides, labels, config)
    )


# -- data quality -----------------------------------------------------------
def daily_ride_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows, requests, customers, delivered rows and rides."""
    return Q.daily_ride_volume(Tables(spark, tables_dir).rides())


def status_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored status value with its count and treatment."""
    return Q.status_vocabulary(Tables(spark, tables_dir).rides())


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arriving rows per ride day."""
    return Q.late_arrival_profile(Tables(spark, tables_dir).rides())


def ride_quality_report(
    spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN, store: TableStore | None = None
) -> DataFrame:
    """Rows failing each extract check; stores the report and the failing rows."""
    store = _store(spark, store)
    rides = Tables(spark, tables_dir).rides()
    report = store.replace("ride_quality_report", Q.ride_quality_report(rides).withColumn("as_of", F.lit(config.as_of)))
    store.replace("ride_quarantine", Q.failing_rows(rides), partition_by=("check_name",))
    return report.drop("as_of")


# -- ride feed ---------------------------------------------------------------
def ride_feed_parse(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed ride rows of every valid feed message; rejects go to quarantine."""
    store = _store(spark, store)
    parsed = parse_messages(Tables(spark, tables_dir).feed())
    store.replace("feed_quarantine", quarantined_messages(parsed))
    return valid_messages(parsed)


def ride_feed_quarantine(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rejected feed messages with the first reason each fails."""
    parsed = parse_messages(Tables(spark, tables_dir).feed())
    return _store(spark, store).replace("feed_quarantine", quarantined_messages(parsed))


def ride_feed_current_state(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """One current row per request, merged into the stored current-state table."""
    store = _store(spark, store)
    valid = valid_messages(parse_messages(Tables(spark, tables_dir).feed()))
    if store.has("feed_current_state"):
        merged = merge_current_state(store.read("feed_current_state"), valid)
    else:
        merged = current_state(valid)
    columns = [c for c in merged.columns if c != "offsets"]
    return store.replace("feed_current_state", merged).select(*columns)


def ride_feed_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late feed messages arrive, per ride day."""
    return late_messages(valid_messages(parse_messages(Tables(spark, tables_dir).feed())))


def ride_history_append(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return the ride extract and the feed's current rides as one history."""
    t = Tables(spark, tables_dir)
    current = current_state(valid_messages(parse_messages(t.feed()))).drop("offsets")
    return _store(spark, store).replace("ride_history", ride_history(t.rides(), current))
