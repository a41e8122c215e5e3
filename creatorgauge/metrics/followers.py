"""Follower growth and loyalty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    log1p,
    size,
    sort_array,
    unix_date,
    when,
)

from creatorgauge.functions.arithmetic import percent, safe_divide, round_to_hundredths
from creatorgauge.functions.times import load_day
from creatorgauge.metrics import ACCOUNT_DAY_KEYS, profiles
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.schemas import COLUMNS

# The `follow_type_nm` values for follow and unfollow counts.
FOLLOW = "FOLLOWER"
UNFOLLOW = "NON_FOLLOWER"

FOLLOW_REPORT_KEYS = [*ACCOUNT_DAY_KEYS, "base_ymd", "acnt_nm"]

# Added to the churn ratio's denominator to avoid division by zero on days with no follows.
CHURN_SMOOTHING = 0.00001
# Loyalty bands as (inclusive upper bound of the churn ratio, label).
CHURN_BANDS = ((-0.1, None), (0.5, "High"), (1.0, "Moderate"), (2.0, "Low"))
WORST_CHURN_BAND = "Critical"

# A spike is an absolute change of at least 20 followers that exceeds 5 times the median absolute
# change over the previous 7 days, at least 3 of which must have data.
SPIKE_MIN_CHANGE = 20
SPIKE_FACTOR = 5
SPIKE_BASELINE_DAYS = 7
SPIKE_MIN_BASELINE_DAYS = 3


def growth_rate(previous: Column, current: Column) -> Column:
    """Return the percentage change from `previous` to `current`."""
    return percent(current - previous, previous)


def compute_weekly_follower_metrics(profile_snapshots: DataFrame) -> DataFrame:
    """Compute growth and estimated loyalty per account and week, where the previous week also has data.

    Public data shows only the net change, so a gain is treated as follows with no unfollows and a
    loss as the opposite. Retention is therefore 100 unless the follower count fell.
    """
    weekly_counts = profiles.with_previous_week(
        profiles.get_weekly_counts(profile_snapshots), ["follower_cnt", "media_cnt"]
    )
    previous = col("prev_follower_cnt")
    current = col("follower_cnt")
    change = current - previous
    gained = when(change < 0, 0).otherwise(change)
    lost = gained - change
    return weekly_counts.withColumns(
        {
            "follow_growth_rate": growth_rate(previous, current),
            "log_growth_rate": growth_rate(log1p(previous), log1p(current)),
            "influencer_activity": expr("media_cnt - prev_media_cnt"),
            "follower_change": change,
            "new_follower": gained,
            "unfollowed": lost,
            "follower_retention_rate": round_to_hundredths(
                percent(previous - lost, previous)
            ),
        }
    )


def aggregate_follow_reports(follow_events: DataFrame) -> DataFrame:
    """Compute `new_follower` and `unfollowed` per report. Duplicates are averaged; a missing type defaults to 0."""

    def mean_count_expr(follow_type: str) -> Column:
        type_filter = f"FILTER (WHERE follow_type_nm = '{follow_type}')"
        return expr(f"coalesce(avg(follow_unfollow_cnt) {type_filter}, 0)")

    return (
        follow_events.dropna(subset=list(COLUMNS["follow_events"]))
        .select("*", load_day())
        .groupBy(*FOLLOW_REPORT_KEYS)
        .agg(
            mean_count_expr(FOLLOW).alias("new_follower"),
            mean_count_expr(UNFOLLOW).alias("unfollowed"),
        )
    )


def compute_observed_loyalty(
    follow_events: DataFrame, profile_snapshots: DataFrame
) -> DataFrame:
    """Compute loyalty from reported follows and unfollows, relative to the follower count loaded on the same day.

    Here `follower_retention_rate` is the net gain as a percentage. It is on a different scale from the
    estimate based on public data, which is why the two populations are never scored together.
    """
    daily_counts = profiles.get_counts_by_load_day(profile_snapshots).where(
        "follower_cnt IS NOT NULL"
    )
    net_gain = expr("new_follower - unfollowed")
    reports = join_aggregated(
        aggregate_follow_reports(follow_events),
        daily_counts.drop("media_cnt"),
        ACCOUNT_DAY_KEYS,
    )
    return reports.withColumns(
        {
            "net_gain": net_gain,
            "unfollow_rate": percent("unfollowed", "follower_cnt"),
            "follower_retention_rate": percent(net_gain, "follower_cnt"),
        }
    )


def compute_loyalty_variants(loyalty: DataFrame) -> DataFrame:
    """Compute four alternative loyalty metrics for each report from `compute_observed_loyalty`."""
    return loyalty.select(
        *FOLLOW_REPORT_KEYS,
        expr("100 - unfollow_rate AS stay_rate"),
        percent("net_gain", expr("follower_cnt + new_follower")).alias("net_gain_rate"),
        percent(expr("follower_cnt - net_gain"), "follower_cnt").alias(
            "prior_base_rate"
        ),
        percent(expr("follower_cnt - unfollowed"), "follower_cnt").alias(
            "retained_rate"
        ),
    )


def compute_churn(follow_events: DataFrame) -> DataFrame:
    """Compute the churn ratio (unfollows per new follower) and its loyalty band."""
    churn_ratio = round_to_hundredths(
        safe_divide("unfollowed", col("new_follower") + CHURN_SMOOTHING)
    )
    band = lit(WORST_CHURN_BAND)
    for upper_bound, label in reversed(CHURN_BANDS):
        band = when(col("churn_ratio") <= upper_bound, label).otherwise(band)
    return (
        aggregate_follow_reports(follow_events)
        .withColumn("churn_ratio", churn_ratio)
        .withColumn("loyalty_band", band)
    )


def filter_valid_follow_events(follow_events: DataFrame) -> DataFrame:
    """Keep follow and unfollow events with a non-null account, date and count."""
    return follow_events.dropna(
        subset=["acnt_id", "base_ymd", "follow_unfollow_cnt"]
    ).where(col("follow_type_nm").isin(FOLLOW, UNFOLLOW))


def latest_follow_count(follow_type: str) -> Column:
    """Build an aggregate for the latest count of `follow_type`, or 0 if there is none. Ties go to the highest count."""
    event_struct = f"IF(follow_type_nm = '{follow_type}', struct(reg_date, follow_unfollow_cnt), NULL)"
    return expr(f"coalesce(max({event_struct}).follow_unfollow_cnt, 0)")


def compute_daily_changes(profile_snapshots: DataFrame) -> DataFrame:
    """Compute `follower_change` per linked account and day, where the previous day also has data."""
    return profiles.with_previous_day(
        profiles.get_daily_followers(profile_snapshots), "base_ymd", ["follower_cnt"]
    ).withColumn("follower_change", expr("follower_cnt - prev_follower_cnt"))


def compute_reported_changes(follow_events: DataFrame) -> DataFrame:
    """Compute `new_follower`, `unfollowed` and their difference, `reported_change`, per account and report date."""
    return (
        filter_valid_follow_events(follow_events)
        .groupBy("acnt_id", "base_ymd")
        .agg(
            latest_follow_count(FOLLOW).alias("new_follower"),
            latest_follow_count(UNFOLLOW).alias("unfollowed"),
        )
        .withColumn("reported_change", expr("new_follower - unfollowed"))
    )


def detect_spikes(profile_snapshots: DataFrame) -> DataFrame:
    """Return the days on which the absolute follower change far exceeds its trailing median."""
    baseline_window = (
        Window.partitionBy("acnt_id")
        .orderBy(unix_date("base_ymd"))
        .rangeBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    abs_change = F.abs("follower_change")
    median = (
        "(get(recent, (size(recent) - 1) >> 1) + get(recent, size(recent) >> 1)) / 2"
    )
    return (
        compute_daily_changes(profile_snapshots)
        .withColumn(
            "recent", sort_array(collect_list(abs_change).over(baseline_window))
        )
        .where(size("recent") >= SPIKE_MIN_BASELINE_DAYS)
        .withColumn("baseline", expr(median))
        .where(
            (abs_change >= SPIKE_MIN_CHANGE)
            & (abs_change > col("baseline") * SPIKE_FACTOR)
        )
        .withColumn("direction", expr("IF(follower_change > 0, 'surge', 'purge')"))
        .drop("recent", "follower_cnt")
    )
