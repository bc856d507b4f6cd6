"""Second looks at the programme: other ways to estimate its effect, and whether the segments still suit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.operators.attribution import (
    attach_segment,
    baseline_from_customer_days,
    customer_day_totals,
    post_join,
    target_copies,
)
from cohortlift.operators.event_study import rides_around_joining
from cohortlift.operators.lift_checks import lift_margins, lift_per_class, lift_under_choices, placebo_lift
from cohortlift.operators.matched_controls import LATER_DAYS, customer_rides, first_joining_days, matched_lift
from cohortlift.operators.segment_count import segment_count_scores
from cohortlift.plans import pipeline as P
from cohortlift.plans.config import DEFAULT_RUN, RunConfig
from cohortlift.sources.scans import RIDE_COLUMNS, roster_pairs, scan_date_range
from cohortlift.sources.store import materialized
from cohortlift.sources.tables import Tables


def lift_matched_controls(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Later rides of targets against customers who rode as often before the same day, but never were targeted."""
    t = Tables(spark, tables_dir)
    days = materialized(customer_rides(t.rides()))
    return matched_lift(days, t.roster(), config.as_of - timedelta(days=LATER_DAYS))


def lift_event_study(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Targets' rides against their segment's baseline, day by day around joining."""
    t = Tables(spark, tables_dir)
    # The baseline and the targets' own days come from the same totals.
    days = materialized(customer_day_totals(P.population_snapshot(t.rides(), config)))
    baseline = baseline_from_customer_days(attach_segment(days, t.labels(), config.default_cluster))
    assigned = P.assign_targets(t.rides(), t.roster(), t.profiles(), config)
    first = config.as_of - timedelta(days=config.window_days)
    return rides_around_joining(days, first_joining_days(t.roster()), assigned, baseline, first, config.as_of)


def segment_count_selection(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Scores of fits with two to ten segments over today's population."""
    features = materialized(P.population_features(P.population_snapshot(Tables(spark, tables_dir).rides(), config)))
    points = materialized(P.standardized_features(features, config))
    return segment_count_scores(points, P.Z_FEATURES, range(2, 11), config.seed, config.starts)


def _lift(t: Tables, baseline: DataFrame, config: RunConfig) -> DataFrame:
    return P.attribute_lift(P.assign_and_total(t.rides(), t.roster(), t.profiles(), config)[1], baseline)


def _baseline(t: Tables, config: RunConfig) -> DataFrame:
    return materialized(P.cluster_daily_baseline(P.population_snapshot(t.rides(), config), t.labels(), config))


def _targeted(t: Tables) -> DataFrame:
    return t.roster().select(F.col("customer_id").alias("customer_request_id")).distinct()


def lift_placebo(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The lift formula applied to customers whom the programme never targeted, beside the targets' lift."""
    t = Tables(spark, tables_dir)
    days = customer_day_totals(P.population_snapshot(t.rides(), config))
    days = materialized(attach_segment(days, t.labels(), config.default_cluster))
    baseline = materialized(baseline_from_customer_days(days))
    others = days.join(_targeted(t), "customer_request_id", "left_anti")
    return placebo_lift(others, baseline, _lift(t, baseline, config))


def lift_confidence(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The incremental share per segment and overall, with an error margin."""
    t = Tables(spark, tables_dir)
    return lift_margins(materialized(_lift(t, _baseline(t, config), config)))


def lift_sensitivity(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The headline lift under every combination of four debatable choices."""
    t = Tables(spark, tables_dir)
    assigned, daily = P.assign_and_total(t.rides(), t.roster(), t.profiles(), config)
    # The totals put unassigned customers into a segment; here they have to stay apart.
    targets = daily.drop("assigned_cluster").join(
        assigned.select("customer_request_id", "assigned_cluster"), "customer_request_id", "left"
    )
    days = (
        customer_day_totals(P.population_snapshot(t.rides(), config))
        .join(t.labels(), "customer_request_id", "left")
        .join(_targeted(t).withColumn("targeted", F.lit(True)), "customer_request_id", "left")
        .withColumn("targeted", F.col("targeted").isNotNull())
    )
    return lift_under_choices(targets, days)


def lift_by_service_type(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The lift of the days on which targets rode in each product class."""
    t = Tables(spark, tables_dir)
    window = scan_date_range(t.rides(), config.programme_start, config.as_of, (*RIDE_COLUMNS, "service_type"))
    rides = post_join(target_copies(window, roster_pairs(t.roster())))
    return lift_per_class(rides, _lift(t, _baseline(t, config), config))
