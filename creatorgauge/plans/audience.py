"""Jobs that track audience and profile changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    sort_array,
    struct,
    zeroifnull,
)

from creatorgauge.functions.tiers import (
    STANDARD_TIERS,
    TIER_COLUMN,
    WIDE_TIERS,
    follower_tier,
)
from creatorgauge.functions.times import (
    WEEK_COLUMNS,
    in_weeks,
    load_day,
    week_label,
    week_start,
)
from creatorgauge.metrics import ACCOUNT_DAY_KEYS, followers, profiles
from creatorgauge.metrics.cleaning import REACTIONS
from creatorgauge.operators.dedupe import compute_period_fingerprints
from creatorgauge.periods import Week
from creatorgauge.sources import files
from creatorgauge.sources.ledger import FileLedger, count_by_file
from creatorgauge.sources.scratch import new_scratch_path
from creatorgauge.sources.stores import KeyedTable
from creatorgauge.sources.tables import Source, open_tables

TIER_SCHEMES = {"standard": STANDARD_TIERS, "wide": WIDE_TIERS}
PROFILE_STATE = ["acnt_nm", "acnt_conn_yn", TIER_COLUMN]


def _load_profiles_with_follower_count(
    spark: SparkSession, source: Source
) -> DataFrame:
    accounts = open_tables(spark, source)["accounts"]
    return profiles.get_weekly_profiles(accounts).where("follower_cnt IS NOT NULL")


def tier_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts per week and tier under both tier schemes, to check whether peer groups are balanced."""
    tiers = {
        name: follower_tier("follower_cnt", scheme)
        for name, scheme in TIER_SCHEMES.items()
    }
    return (
        _load_profiles_with_follower_count(spark, source)
        .withColumns(tiers)
        .unpivot([*WEEK_COLUMNS, "acnt_conn_yn"], list(tiers), "scheme", TIER_COLUMN)
        .groupBy(*WEEK_COLUMNS, "scheme", TIER_COLUMN)
        .agg(
            count("*").alias("account_cnt"),
            expr("count_if(acnt_conn_yn = 'Y') AS connected_cnt"),
        )
    )


def tier_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts per week-over-week tier transition, to show movement between peer groups."""
    return (
        profiles.with_previous_week(
            _load_profiles_with_follower_count(spark, source), ["follower_cnt"]
        )
        .withColumns(
            {
                "from_tier": follower_tier("prev_follower_cnt"),
                "to_tier": follower_tier("follower_cnt"),
            }
        )
        .groupBy(*WEEK_COLUMNS, "from_tier", "to_tier")
        .agg(
            count("*").alias("account_cnt"),
            expr("sum(follower_cnt - prev_follower_cnt) AS follower_change"),
        )
    )


def follower_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect single-day follower spikes and drops, which distort the growth scores of a whole cohort."""
    return followers.detect_spikes(open_tables(spark, source)["profile_snapshots"])


def daily_engagement_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the likes, comments, shares and saves that each linked account gained per load day.

    Insight counters are cumulative, so each gain is the delta from the previous non-null value.
    A post's first value is only a baseline, and a counter that decreases gives a negative gain.
    """
    post_window = Window.partitionBy("acnt_id", "media_id").orderBy("load_day")
    gains = {
        name.replace("_cnt", "_gain"): col(name)
        - expr(f"lag({name}) IGNORE NULLS").over(post_window)
        for name in REACTIONS
    }
    return (
        open_tables(spark, source)["post_insights"]
        .dropna(subset=["acnt_id", "media_id"])
        .groupBy("acnt_id", "media_id", load_day())
        .agg(*[F.max(name).alias(name) for name in REACTIONS])
        .withColumns(gains)
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(
            count("*").alias("post_cnt"),
            *[zeroifnull(F.sum(name)).alias(name) for name in gains],
        )
    )


def profile_history_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the SCD Type 2 table of account profile versions.

    `weeks` holds the Monday of each week a version was observed. The current version has a null `valid_to`.
    """
    schema = {
        "acnt_id": "string",
        "valid_from": "date",
        "valid_to": "date",
        **dict.fromkeys(PROFILE_STATE, "string"),
        "weeks_seen": "bigint",
        "weeks": "array<date>",
    }
    return KeyedTable(spark, root, ["acnt_id", "valid_from"], schema)


def _versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each account's consecutive weekly snapshots with the same state into one version.

    Window partition size is bounded by the number of calendar weeks.
    """
    account_window = Window.partitionBy("acnt_id")
    state = struct(*PROFILE_STATE)
    return (
        snapshots.withColumn(
            "changed",
            ~state.eqNullSafe(lag(state).over(account_window.orderBy("monday"))),
        )
        .withColumn(
            "version", count_if("changed").over(account_window.orderBy("monday"))
        )
        .groupBy("acnt_id", "version", *PROFILE_STATE)
        .agg(
            F.min("monday").alias("valid_from"),
            count("*").alias("weeks_seen"),
            sort_array(collect_list("monday")).alias("weeks"),
        )
        .withColumn(
            "valid_to", lead("valid_from").over(account_window.orderBy("valid_from"))
        )
    )


def _merge_weeks(
    history: KeyedTable, change: str, accounts: DataFrame, mondays: list[date]
) -> None:
    """Rebuild and upsert the versions from the earliest given week onward.

    A new latest week affects only the current versions. Existing history for the given weeks is
    replaced, so the merge is idempotent.
    """
    incoming = profiles.get_weekly_profiles(
        accounts.where(in_weeks(map(Week.of, mondays)))
    )
    incoming = incoming.withColumns(
        {"monday": week_start(), TIER_COLUMN: follower_tier("follower_cnt")}
    )
    affected = history.read().where(
        isnull("valid_to") | (col("valid_to") >= min(mondays))
    )
    existing = affected.select(
        "acnt_id", *PROFILE_STATE, explode("weeks").alias("monday")
    )
    rebuilt = _versions(
        existing.where(~col("monday").isin(mondays)).unionByName(
            incoming.select(existing.columns)
        )
    )
    upserts_and_deletes = rebuilt.join(
        affected.select(*history.keys), list(history.keys), "full"
    )
    history.upsert(change, upserts_and_deletes, delete_if=isnull("weeks"))


def _merge_changed_weeks(history: KeyedTable, accounts: DataFrame) -> None:
    """Merge new or changed weeks, recording each merged week's fingerprint in a marker directory."""
    spark = history.spark
    marker_root = f"{history.root}/_merged"
    merged = dict(
        marker.split("/")[-2:]
        for marker in files.glob_paths(spark, f"{marker_root}/*/*/*")
    )
    incoming = {
        week.monday: fingerprint
        for week, fingerprint in compute_period_fingerprints(
            accounts, week_label()
        ).items()
    }
    pending = sorted(
        monday
        for monday, fingerprint in incoming.items()
        if merged.get(str(monday)) != fingerprint
    )
    for mondays in filter(None, (pending[:-1], pending[-1:])):
        change = f"merge-{len(history.applied()):08d}"
        _merge_weeks(history, change, accounts, mondays)
        for monday in mondays:
            files.make_folder(
                spark, f"{marker_root}/{change}/{monday}/{incoming[monday]}"
            )


def account_profile_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each account's handle, connection flag and tier.

    New and changed weeks are merged regardless of arrival order. For file-based sources, only
    weeks affected by new or modified files are checked. Earlier weeks are backfilled in one batch,
    then the latest week is merged separately. The job is idempotent.
    """
    history = profile_history_table(
        spark, output or new_scratch_path(spark, "profile-history")
    )
    tables = open_tables(spark, source)
    ledger = FileLedger(spark, f"{history.root}/_ledger")
    if "accounts" not in tables.paths:
        _merge_changed_weeks(history, tables["accounts"])
    elif file_changes := ledger.arrivals(
        "accounts", tables.paths["accounts"], True, tables.quarantine
    ):
        row_counts = count_by_file(file_changes.rows.withColumn("period", week_label()))
        weeks = {week for _, week in row_counts} | file_changes.outdated_periods
        _merge_changed_weeks(
            history, tables.open("accounts", frozenset(weeks)).where(in_weeks(weeks))
        )
        ledger.record(f"files-{len(ledger.updates())}", file_changes, row_counts)
    return history.read().drop("weeks")
