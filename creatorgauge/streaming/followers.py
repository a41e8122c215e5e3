"""Streaming jobs for follower counts, follows and unfollows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, count, expr, lag, struct, trunc

from creatorgauge.functions.arithmetic import percent
from creatorgauge.functions.tiers import follower_tier
from creatorgauge.metrics import followers, profiles
from creatorgauge.metrics.followers import UNFOLLOW
from creatorgauge.operators.joins import join_aggregated, salted_join
from creatorgauge.sources.scratch import materialize, release
from creatorgauge.streaming.combining import (
    upsert_max_by_key,
    aggregate_time_spans,
    spans_within_lag,
)
from creatorgauge.streaming.runner import Batch, FileStream

ACCOUNT_DAY_KEYS = ["acnt_id", "base_ymd"]
# Join keys with more unfollow rows than this are salted to spread them across tasks.
UNFOLLOW_SKEW_THRESHOLD = 500

_DAY_COLUMNS = {"acnt_id": "string", "base_ymd": "date"}


def stream_weekly_follow_totals(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Maintain weekly follow and unfollow totals per account, correcting them when a count is resent.

    The latest count per day and type is stored as state, and each batch recomputes the weeks it affects.
    """
    stream = FileStream(spark, folder, ["follow_events"], output, skip_unreadable)
    keys = ["acnt_id", "week_start"]
    metrics = ["new_follower", "unfollowed", "net_gain", "day_cnt"]
    totals = stream.keyed_table(
        keys,
        {"acnt_id": "string", "week_start": "date", **dict.fromkeys(metrics, "bigint")},
    )
    state_key_columns = _DAY_COLUMNS | {"follow_type_nm": "string"}
    value_columns = {"reg_date": "timestamp_ntz", "follow_unfollow_cnt": "bigint"}
    state = stream.keyed_table(
        list(state_key_columns), state_key_columns | value_columns, "standing_counts"
    )
    week_start = trunc("base_ymd", "week").alias("week_start")

    def upsert_weekly_totals(change_id: str, batch: Batch) -> None:
        events_df = followers.filter_valid_follow_events(batch["follow_events"])
        upsert_max_by_key(state, change_id, events_df, struct(*value_columns))
        affected_df = (
            state.read()
            .select("*", week_start)
            .join(events_df.select("acnt_id", week_start).distinct(), keys)
        )
        by_week = followers.compute_reported_changes(affected_df).groupBy(
            "acnt_id", week_start
        )
        totals_df = by_week.agg(
            F.sum("new_follower"),
            F.sum("unfollowed"),
            F.sum("reported_change"),
            count("*"),
        )
        totals.upsert(change_id, totals_df.toDF(*keys, *metrics))

    return stream.upsert_into(totals, upsert_weekly_totals)


def _get_alert_candidates(counts_df: DataFrame, alert_percent: int) -> DataFrame:
    """Return the counts that would alert against the other side's extreme value, with bitwise join keys.

    A pair alerts if the `level` of its follower count is below that of its unfollow count. The highest
    differing `bit` is then 0 in the former and 1 in the latter, and the `higher_bits` are equal.
    An equi-join on those columns therefore finds each such pair once, without comparing any others.
    """
    max_followers = f"least(CAST(count AS decimal(22)) * 100, {(2**63 - 2) * alert_percent}) DIV {alert_percent}"
    levels_df = counts_df.withColumn(
        "level", expr(f"IF(is_unfollow, {max_followers} + 1, count)")
    )
    bounds_df = levels_df.groupBy(*ACCOUNT_DAY_KEYS).agg(
        expr("max(level) FILTER (WHERE is_unfollow) AS highest"),
        expr("min(level) FILTER (WHERE NOT is_unfollow) AS lowest"),
    )
    return (
        join_aggregated(levels_df, bounds_df, ACCOUNT_DAY_KEYS)
        .where("IF(is_unfollow, level > lowest, level < highest)")
        .withColumn("bit", expr("explode(sequence(0, length(bin(highest)) - 1))"))
        .where("bit_get(level, bit) = int(is_unfollow)")
        .select(
            *counts_df.columns, "bit", expr("shiftright(level, bit + 1) AS higher_bits")
        )
    )


def _find_new_alerts(candidates_df: DataFrame, max_lag: timedelta) -> DataFrame:
    """Return the alerts with a new count on either side, given materialized `_get_alert_candidates` output."""
    join_keys = [*ACCOUNT_DAY_KEYS, "bit", "higher_bits"]

    def select_side(condition: str, alias: str, prefix: str, flag: str) -> DataFrame:
        bounds = [f"loaded_{bound} AS {prefix}_{bound}" for bound in ("min", "max")]
        return candidates_df.where(condition).selectExpr(
            *join_keys, f"count AS {alias}", *bounds, f"{flag} AS new_unfollow"
        )

    unfollows_df = select_side("is_unfollow", "unfollowed", "reported", "is_new")
    followers_df = select_side(
        "NOT is_unfollow",
        "follower_cnt",
        "counted",
        "explode(array_distinct(array(true, NOT is_new)))",
    )
    # Force a sort-merge join: a few counts can fan out into many alerts, and a broadcast would leave that to one task.
    followers_df = followers_df.hint("merge")
    salt_options = {
        "spread_by": "unfollowed",
        "hot_rows": UNFOLLOW_SKEW_THRESHOLD,
        "multiplying": True,
    }
    pairs_df = salted_join(
        unfollows_df, followers_df, [*join_keys, "new_unfollow"], **salt_options
    )
    return (
        pairs_df.where(spans_within_lag("reported", "counted", max_lag))
        .select(*ACCOUNT_DAY_KEYS, "unfollowed", "follower_cnt")
        .distinct()
        .withColumn("unfollow_rate", percent("unfollowed", "follower_cnt"))
    )


def _extract_count_spans(batch: Batch, max_lag: timedelta) -> DataFrame:
    """Return a batch's positive unfollow and follower counts with their load time spans."""
    unfollows_df = batch["follow_events"].where(f"follow_type_nm = '{UNFOLLOW}'")
    unfollows_df = unfollows_df.selectExpr(
        *ACCOUNT_DAY_KEYS,
        "true AS is_unfollow",
        "follow_unfollow_cnt AS count",
        "reg_date",
    )
    followers_df = batch["profile_snapshots"].selectExpr(
        *ACCOUNT_DAY_KEYS, "false", "follower_cnt", "reg_date"
    )
    counts_df = unfollows_df.union(followers_df).withColumnRenamed("reg_date", "loaded")
    return aggregate_time_spans(
        counts_df.where("count > 0").dropna(), "loaded", max_lag
    )


def stream_unfollow_alerts(
    spark: SparkSession,
    folder: str,
    *,
    alert_percent: int = 1,
    max_lag_hours: int = 48,
    output: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Append an alert when a day's unfollows reach `alert_percent` of the account's followers.

    The two counts come from different loads, in either order. They are matched if they refer to
    the same day and were loaded at most `max_lag_hours` apart. All counts are stored, with repeated
    loads aggregated into time spans, and each batch is matched against the counts for the days it affects.
    """
    if alert_percent < 1:
        raise ValueError(f"alert_percent must be at least 1, got {alert_percent}")
    stream = FileStream(
        spark, folder, ["follow_events", "profile_snapshots"], output, skip_unreadable
    )
    span_columns = dict.fromkeys(["loaded_min", "loaded_max"], "timestamp_ntz")
    state_columns = (
        _DAY_COLUMNS | {"is_unfollow": "boolean", "count": "bigint"} | span_columns
    )
    state = stream.keyed_table(list(state_columns), state_columns, "figures")
    key_columns = _DAY_COLUMNS | {"unfollowed": "bigint", "follower_cnt": "bigint"}
    alerts = stream.keyed_table(
        list(key_columns), key_columns | {"unfollow_rate": "double"}
    )
    max_lag = timedelta(hours=max_lag_hours)

    def upsert_alerts(change_id: str, batch: Batch) -> None:
        new_df = materialize(_extract_count_spans(batch, max_lag))
        stored_df = join_aggregated(
            state.read(), new_df.select(ACCOUNT_DAY_KEYS).distinct(), ACCOUNT_DAY_KEYS
        )
        state.upsert(change_id, new_df)
        counts_df = new_df.selectExpr("*", "true AS is_new").unionByName(
            stored_df.selectExpr("*", "false AS is_new")
        )
        candidates_df = materialize(_get_alert_candidates(counts_df, alert_percent))
        alerts.upsert(
            change_id,
            _find_new_alerts(candidates_df, max_lag).join(
                alerts.read(), list(key_columns), "left_anti"
            ),
        )
        release(new_df, candidates_df)

    return stream.upsert_into(alerts, upsert_alerts)


def _add_previous_tier(daily_counts_df: DataFrame) -> DataFrame:
    """Add each day's follower tier, plus the date and tier of the account's previous observation."""
    window = Window.partitionBy("acnt_id").orderBy("base_ymd")
    return daily_counts_df.withColumn(
        "to_tier", follower_tier("follower_cnt")
    ).withColumns(
        {
            "prev_base_ymd": lag("base_ymd").over(window),
            "from_tier": lag("to_tier").over(window),
        }
    )


def stream_tier_changes(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Maintain a table of the days on which a linked account changed follower tier.

    A late row can add, update or delete a tier change, so each day's minimum count is stored as state
    and each batch recomputes its accounts' changes from the earliest affected day.
    """
    stream = FileStream(spark, folder, ["profile_snapshots"], output, skip_unreadable)
    transition_columns = {
        "prev_base_ymd": "date",
        "from_tier": "string",
        "to_tier": "string",
    }
    count_columns = {"follower_cnt": "bigint"}
    state = stream.keyed_table(
        ACCOUNT_DAY_KEYS, _DAY_COLUMNS | count_columns, "daily_counts"
    )
    tier_changes = stream.keyed_table(
        ACCOUNT_DAY_KEYS, _DAY_COLUMNS | transition_columns | count_columns
    )

    def upsert_tier_changes(change_id: str, batch: Batch) -> None:
        new_df = materialize(profiles.get_daily_followers(batch["profile_snapshots"]))
        upsert_max_by_key(state, change_id, new_df, bitwise_not("follower_cnt"))
        affected_df = new_df.groupBy("acnt_id").agg(F.min("base_ymd").alias("since"))
        transitions_df = _add_previous_tier(
            state.read().join(affected_df, "acnt_id")
        ).where("base_ymd >= since")
        tier_changes.upsert(
            change_id,
            transitions_df,
            delete_if=expr("(from_tier <> to_tier) IS NOT TRUE"),
        )
        release(new_df)

    return stream.upsert_into(tier_changes, upsert_tier_changes)
