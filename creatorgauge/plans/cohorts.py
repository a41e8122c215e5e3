"""Jobs that explain scores and evaluate alternative cohorts and scales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, max_by, min_by, when

from creatorgauge.functions.arithmetic import any_infinite
from creatorgauge.functions.text import PROFILE_HOST
from creatorgauge.functions.tiers import TIER_COLUMN, WIDE_TIERS, TierScheme
from creatorgauge.functions.times import WEEK_COLUMNS, in_weeks
from creatorgauge.metrics import (
    ACCOUNT_DAY_KEYS,
    ACCOUNT_WEEK_KEYS,
    categories,
    cleaning,
    members,
    populations,
    profiles,
    raw_scores,
)
from creatorgauge.metrics.populations import COHORT_KEYS
from creatorgauge.metrics.raw_scores import INSIGHT_METRICS, PUBLIC_METRICS
from creatorgauge.operators.dedupe import dedupe
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.operators.ordering import get_top_n_per_group
from creatorgauge.operators.scaling import (
    ONE_TO_FIVE,
    Scale,
    compute_cohort_bounds,
    filter_scalable_rows,
    scale_within_cohort,
)
from creatorgauge.operators.trimming import compute_trimmed_bounds
from creatorgauge.periods import DEFAULT_RUN_DATE, Week, get_scored_load_day
from creatorgauge.plans.runs import DailySnapshots, WeeklySnapshots
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, Tables, open_tables

WEEKLY_COHORT_KEYS = [*WEEK_COLUMNS, *COHORT_KEYS]
METRIC_COHORT_KEYS = ["population", *COHORT_KEYS, "metric"]
COHORT_BOUNDS_COLUMNS = [
    "cohort_size",
    "bounds.value.least AS min_value",
    "bounds.value.greatest AS max_value",
]

# Log-transform the two heavy-tailed metrics and reverse activity so frequent posting scores lower.
LOG_REVERSED_SCALE = Scale(
    low=0,
    high=5,
    logged=("follow_growth_rate", "avg_post_efficiency"),
    reversed=("activity_score",),
)
# Keeps floating-point noise from trimming a cohort whose values are all equal.
TRIM_MARGIN = 0.000001


def _unpivot_raw_metrics(tables: Tables, run_date: date, host: str) -> DataFrame:
    """Return one row per `population`, scored account and `metric`, with the unscaled `value`."""
    weekly_inputs = WeeklySnapshots.of_feeds(tables).inputs([Week.of(run_date)])
    daily_inputs = DailySnapshots(tables).inputs([get_scored_load_day(run_date)])

    def unpivot_metrics(
        population: str, candidates: DataFrame, metrics: list[str]
    ) -> DataFrame:
        scored = filter_scalable_rows(candidates, COHORT_KEYS, metrics).withColumn(
            "population", lit(population)
        )
        return scored.unpivot(
            ["population", "acnt_id", "acnt_nm", *COHORT_KEYS],
            metrics,
            "metric",
            "value",
        )

    unconnected = unpivot_metrics(
        "unconnected",
        populations.get_unconnected_members(weekly_inputs, host),
        PUBLIC_METRICS,
    )
    return unconnected.unionByName(
        unpivot_metrics(
            "connected",
            populations.get_connected_members(daily_inputs),
            INSIGHT_METRICS,
        )
    )


def cohort_bounds(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    host: str = PROFILE_HOST,
) -> DataFrame:
    """Return each cohort's size and the per-metric min and max needed to reproduce its scores."""
    values = _unpivot_raw_metrics(open_tables(spark, source), run_date, host)
    return compute_cohort_bounds(values, METRIC_COHORT_KEYS, ["value"]).selectExpr(
        *METRIC_COHORT_KEYS, *COHORT_BOUNDS_COLUMNS
    )


def score_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    host: str = PROFILE_HOST,
) -> DataFrame:
    """Return every score in a run with its raw value and cohort bounds.

    Useful for explaining a low score to a creator: often a single outlier has widened the range.
    """
    values = materialize(
        _unpivot_raw_metrics(open_tables(spark, source), run_date, host)
    )
    return (
        join_aggregated(
            values,
            compute_cohort_bounds(values, METRIC_COHORT_KEYS, ["value"]),
            METRIC_COHORT_KEYS,
        )
        .withColumn("score", ONE_TO_FIVE.score("value"))
        .selectExpr(*values.columns, "score", *COHORT_BOUNDS_COLUMNS)
    )


def find_cohort_extremes(scored_values: DataFrame) -> DataFrame:
    """Find the lowest and highest account per cohort and metric. Accounts with multiple handles count once."""
    values = materialize(dedupe(scored_values, [*METRIC_COHORT_KEYS, "acnt_id"]))
    group_keys = [*METRIC_COHORT_KEYS, "side"]
    rank_order = [expr("round(IF(side = 'top', -value, value), 9)"), "acnt_id"]
    values_by_side = values.withColumn("side", explode(lit(["bottom", "top"])))
    extremes = (
        get_top_n_per_group(values_by_side, group_keys, rank_order, 2, "place")
        .groupBy(*group_keys)
        .agg(
            *[
                min_by(name, "place").alias(name)
                for name in ("acnt_id", "acnt_nm", "value")
            ],
            max_by("value", "place").alias("next_value"),
        )
    )
    cohort_ranges = compute_cohort_bounds(
        values, METRIC_COHORT_KEYS, ["value"]
    ).selectExpr(
        *METRIC_COHORT_KEYS,
        "cohort_size AS account_cnt",
        "bounds.value.greatest - bounds.value.least AS width",
    )
    return (
        extremes.join(
            cohort_ranges.where("account_cnt > 2 AND round(width, 9) > 0"),
            METRIC_COHORT_KEYS,
        )
        .withColumn("range_share", expr("try_divide(abs(value - next_value), width)"))
        .drop("width")
    )


def cohort_range_setters(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    host: str = PROFILE_HOST,
) -> DataFrame:
    """Return the accounts that set each cohort's bounds and the share of the range due to each alone.

    A `range_share` near 1 means one outlier compresses all its peers to nearly the same score,
    so its data should be reviewed before the run is published. Cohorts with fewer than three
    accounts or only one distinct value are excluded.
    """
    return find_cohort_extremes(
        _unpivot_raw_metrics(open_tables(spark, source), run_date, host)
    )


def unconnected_exclusion_reasons(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    host: str = PROFILE_HOST,
) -> DataFrame:
    """Return the first rule that excluded each tracked account from weekly scoring.

    Useful for explaining a missing score to a creator. Accounts not excluded have the `outcome` "scored".
    """
    tables = WeeklySnapshots.of_feeds(open_tables(spark, source)).inputs(
        [Week.of(run_date)]
    )
    totals = materialize(
        cleaning.aggregate_public_counters(tables["posts"], tables["post_counters"])
    )
    metrics = raw_scores.compute_public_metrics(
        tables, raw_scores.compute_unconnected_efficiency(tables, totals)
    )
    tracked_accounts = profiles.get_previous_week_profiles(tables["accounts"])
    eligibility = populations.with_member_interest(
        tracked_accounts, tables, host, "left"
    )
    for lookup in (
        totals.selectExpr("acnt_id", f"{cleaning.HAS_LIKES} AS liked"),
        metrics.select("acnt_id", any_infinite(PUBLIC_METRICS).alias("infinite")),
        members.get_linked_accounts(tables["members"]).withColumn("linked", lit(True)),
        categories.get_main_categories(tables["category_labels"]),
    ):
        eligibility = eligibility.join(lookup, "acnt_id", "left")
    outcome_expr = f"""
        CASE WHEN NOT ({profiles.IS_UNCONNECTED}) THEN 'flag_not_n'
             WHEN NOT ({profiles.MAY_HAVE_POSTS}) THEN 'zero_media'
             WHEN liked IS NULL THEN 'no_posts'
             WHEN NOT liked THEN 'low_likes'
             WHEN infinite IS NULL THEN 'incomplete'
             WHEN main_interest_category IS NULL THEN 'not_member'
             WHEN linked THEN 'connected_member'
             WHEN main_category IS NULL THEN 'no_category'
             WHEN infinite THEN 'infinite_metric'
             ELSE 'scored' END AS outcome"""
    return eligibility.selectExpr("acnt_id", outcome_expr)


def score_run_comparison(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    host: str = PROFILE_HOST,
) -> DataFrame:
    """Compare scores week over week and mark whether each account entered, left, changed tier or stayed."""
    week = Week.of(run_date)
    inputs = WeeklySnapshots.of_feeds(open_tables(spark, source)).expect(
        [week.earlier(), week]
    )
    scores = populations.score(
        populations.get_unconnected_members(inputs, host), inputs
    )
    compared_columns = [TIER_COLUMN, *PUBLIC_METRICS]
    is_current_week = in_weeks([week])
    comparison = scores.groupBy("acnt_id").agg(
        *[
            F.max(when(is_current_week, col(name))).alias(name)
            for name in compared_columns
        ],
        *[
            F.max(when(~is_current_week, col(name))).alias(f"prev_{name}")
            for name in compared_columns
        ],
    )
    status_expr = f"""
        CASE WHEN prev_{TIER_COLUMN} IS NULL THEN 'entered'
             WHEN {TIER_COLUMN} IS NULL THEN 'left'
             WHEN {TIER_COLUMN} <> prev_{TIER_COLUMN} THEN 'changed_tier'
             ELSE 'stayed' END AS status"""
    return comparison.selectExpr("acnt_id", status_expr, *comparison.columns[1:])


def tier_engagement(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    tiers: TierScheme = WIDE_TIERS,
) -> DataFrame:
    """Compute mean likes, shares, saves and views per post for each tier of scored linked accounts.

    Clear differences between tiers indicate well-chosen thresholds. Accounts are weighted by post count.
    """
    tables = DailySnapshots(open_tables(spark, source)).inputs(
        [get_scored_load_day(run_date)]
    )
    candidates = populations.get_connected_for_analysis(tables, tiers, "floor")
    totals = cleaning.get_eligible_linked_accounts(
        tables["post_insights"], tables["profile_insights"], tables["profile_snapshots"]
    )
    return (
        filter_scalable_rows(candidates, COHORT_KEYS, INSIGHT_METRICS)
        .join(totals, ACCOUNT_DAY_KEYS)
        .groupBy(TIER_COLUMN)
        .agg(
            count("*").alias("account_cnt"),
            F.sum("post_rows").alias("post_rows"),
            *[
                expr(f"sum({name}_filled_sum) / sum(post_rows) AS avg_{name}")
                for name in ("like_cnt", "share_cnt", "save_cnt", "views_cnt")
            ],
        )
    )


def scores_log_reversed(
    spark: SparkSession, source: Source, *, scale: Scale = LOG_REVERSED_SCALE
) -> DataFrame:
    """Score all labelled unconnected accounts for each week on an alternative `scale`.

    By default the range is 0 to 5, skewed metrics are log-transformed, and activity is reversed.
    """
    tables = open_tables(spark, source)
    labelled = (
        raw_scores.compute_unconnected_metrics(tables)
        .join(categories.get_main_categories(tables["category_labels"]), "acnt_id")
        .select(*ACCOUNT_WEEK_KEYS, *COHORT_KEYS, *PUBLIC_METRICS)
    )
    return scale_within_cohort(
        materialize(labelled), WEEKLY_COHORT_KEYS, PUBLIC_METRICS, scale
    )


def scores_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Score linked accounts within each load day and tier, regardless of category.

    These cohorts are larger than the default ones and need no category label. Ties score the lower bound.
    """
    raw_metrics = materialize(
        raw_scores.compute_connected_metrics(open_tables(spark, source))
    )
    return scale_within_cohort(
        raw_metrics, ["load_day", TIER_COLUMN], INSIGHT_METRICS, Scale(tie=1)
    )


def scores_by_interest(
    spark: SparkSession, source: Source, *, host: str = PROFILE_HOST
) -> DataFrame:
    """Score unconnected accounts within each week, tier and self-declared interest."""
    tables = open_tables(spark, source)
    cohort_keys = ["main_interest_category", TIER_COLUMN]
    raw_metrics = populations.with_interest_or_default(
        raw_scores.compute_unconnected_metrics(tables), tables, host
    )
    raw_metrics = materialize(
        raw_metrics.select(*ACCOUNT_WEEK_KEYS, *cohort_keys, *PUBLIC_METRICS)
    )
    return scale_within_cohort(
        raw_metrics, [*WEEK_COLUMNS, *cohort_keys], PUBLIC_METRICS
    )


def _get_efficiency_by_cohort(tables: Tables) -> DataFrame:
    labels = categories.get_main_categories(tables["category_labels"])
    labelled = raw_scores.compute_unconnected_efficiency(tables).join(labels, "acnt_id")
    return filter_scalable_rows(
        labelled, WEEKLY_COHORT_KEYS, ["avg_post_efficiency"]
    ).select(*WEEKLY_COHORT_KEYS, "acnt_id", "acnt_nm", "avg_post_efficiency")


def cohort_leaderboard(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top unconnected creators by post efficiency per week, category and tier, as a brand shortlist."""
    creators = materialize(_get_efficiency_by_cohort(open_tables(spark, source)))
    cohort_sizes = creators.groupBy(*WEEKLY_COHORT_KEYS).agg(
        count("*").alias("cohort_size")
    )
    rank_order = [F.round("avg_post_efficiency", 9).desc(), "acnt_id"]
    return (
        get_top_n_per_group(creators, WEEKLY_COHORT_KEYS, rank_order, limit, "place")
        .join(cohort_sizes, WEEKLY_COHORT_KEYS)
        .select(
            *WEEKLY_COHORT_KEYS,
            "place",
            "acnt_id",
            "acnt_nm",
            "avg_post_efficiency",
            "cohort_size",
        )
    )


def outlier_trimmed_bounds(
    spark: SparkSession, source: Source, *, deviations: float = 3.0
) -> DataFrame:
    """Compute scaling bounds for post efficiency that are robust to outliers.

    Each weekly cohort is trimmed until all values are within `deviations` standard deviations of its mean.
    """
    creators = _get_efficiency_by_cohort(open_tables(spark, source))
    return compute_trimmed_bounds(
        creators, WEEKLY_COHORT_KEYS, "avg_post_efficiency", deviations, TRIM_MARGIN
    )
