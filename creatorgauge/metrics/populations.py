"""Select the scoring populations and score their accounts within cohorts.

Each population is a table of candidates: raw metrics with interest and category attached. Only
candidates are included in the cohorts, so an account that is not scored never affects another's score.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from creatorgauge.functions.arithmetic import any_infinite
from creatorgauge.functions.text import DEFAULT_INTEREST
from creatorgauge.functions.tiers import TIER_COLUMN, TierScheme
from creatorgauge.functions.times import WEEK_COLUMNS
from creatorgauge.metrics import (
    ACCOUNT_DAY_KEYS,
    categories,
    members,
    raw_scores,
    sales,
)
from creatorgauge.metrics.raw_scores import INSIGHT_METRICS
from creatorgauge.operators.dedupe import dedupe
from creatorgauge.operators.joins import JoinType, join_aggregated
from creatorgauge.operators.scaling import ONE_TO_FIVE, Scale, scale_within_cohort
from creatorgauge.sources.schemas import WEEKLY_KEYS
from creatorgauge.sources.scratch import materialize_with_counts
from creatorgauge.sources.tables import Tables

log = logging.getLogger(__name__)

COHORT_KEYS = ["main_category", TIER_COLUMN]
IDENTITY_COLUMNS = [
    "acnt_id",
    "acnt_nm",
    TIER_COLUMN,
    "main_interest_category",
    "main_category",
    "top_3_category",
]


def build_score_schema(metrics: list[str]) -> dict[str, str]:
    """Return the column names and types of a score table with the given metrics."""
    return {
        **dict.fromkeys(IDENTITY_COLUMNS, "string"),
        **dict.fromkeys(metrics, "double"),
        "member_uid": "bigint",
        "user_id": "string",
        "is_connected": "string",
    }


def with_member_interest(
    df: DataFrame, tables: Tables, host: str, how: JoinType
) -> DataFrame:
    """Join the `main_interest_category` of the unconnected member who entered each row's handle."""
    interests = members.get_member_interests(tables["members"], tables["sellers"], host)
    return join_aggregated(
        df, members.get_interest_by_handle(interests), ["acnt_nm"], how
    )


def with_interest_or_default(df: DataFrame, tables: Tables, host: str) -> DataFrame:
    """Apply `with_member_interest` as a left join, assigning the default interest to non-members."""
    joined = with_member_interest(df, tables, host, "left")
    return joined.fillna({"main_interest_category": DEFAULT_INTEREST})


def _labelled(df: DataFrame, tables: Tables) -> DataFrame:
    return df.join(categories.get_account_labels(tables["category_labels"]), "acnt_id")


def _exclude_linked_accounts(df: DataFrame, tables: Tables) -> DataFrame:
    """Drop accounts linked by a member, which are scored from insights regardless of their connection flag."""
    return df.join(
        members.get_linked_accounts(tables["members"]), "acnt_id", "left_anti"
    )


def get_unconnected_members(tables: Tables, host: str) -> DataFrame:
    """Return weekly candidates for unconnected accounts whose handle was entered by a member."""
    matched = with_member_interest(
        raw_scores.compute_unconnected_metrics(tables), tables, host, "inner"
    )
    return _labelled(_exclude_linked_accounts(matched, tables), tables)


def get_prospects(tables: Tables) -> DataFrame:
    """Return weekly candidates for unconnected accounts, regardless of membership."""
    df = raw_scores.compute_unconnected_metrics(tables).withColumn(
        "main_interest_category", lit(DEFAULT_INTEREST)
    )
    return _labelled(_exclude_linked_accounts(df, tables), tables)


def get_tracked_accounts(tables: Tables, shop_sales: DataFrame, host: str) -> DataFrame:
    """Return weekly candidates for all accounts, linked or not, from deduplicated public data, with ad efficiency."""
    # Profiles need no separate deduplication, as they are reduced to one row per account downstream.
    # Captions are only used to distinguish edits of a post, so a hash is sufficient.
    posts = tables["posts"].withColumn("media_cn", xxhash64("media_cn"))
    deduped_tables = tables.replacing(
        posts=dedupe(posts, [*WEEK_COLUMNS, *WEEKLY_KEYS["posts"]]),
        post_counters=dedupe(
            tables["post_counters"], [*WEEK_COLUMNS, *WEEKLY_KEYS["post_counters"]]
        ),
    )
    df = raw_scores.compute_public_metrics(
        deduped_tables, raw_scores.compute_tracked_efficiency(deduped_tables)
    )
    df = with_interest_or_default(df, tables, host)
    return _labelled(
        sales.with_ad_efficiency(df, shop_sales, keep_non_sellers=True), tables
    )


def get_connected_members(tables: Tables) -> DataFrame:
    """Return candidates for member-linked accounts, one row per load day, account and handle used that day."""
    interests = members.get_interest_by_account(
        members.get_member_interests(tables["members"], tables["sellers"])
    )
    return _labelled(
        raw_scores.compute_connected_metrics(tables).join(interests, "acnt_id"), tables
    )


def get_connected_for_analysis(
    tables: Tables, tiers: TierScheme, zero_views: str
) -> DataFrame:
    """Return one row per load day and linked account, with its declared interest untranslated."""
    declared_interests = members.get_member_interests(
        tables["members"], tables["sellers"], translate=False
    )
    df = dedupe(
        raw_scores.compute_connected_metrics(tables, tiers, zero_views),
        ACCOUNT_DAY_KEYS,
    )
    return _labelled(
        df.join(members.get_interest_by_account(declared_interests), "acnt_id"), tables
    )


def score(
    candidates: DataFrame, tables: Tables, scale: Scale = ONE_TO_FIVE
) -> DataFrame:
    """Scale the candidates' metrics within period, category and tier, and add the member columns.

    Candidates with an infinite metric cannot be scaled. Their count is logged, along with the affected metrics.
    """
    period_keys = [
        name for name in [*WEEK_COLUMNS, "load_day"] if name in candidates.columns
    ]
    metrics = [name for name in INSIGHT_METRICS if name in candidates.columns]
    candidate_metrics = candidates.select(*period_keys, *IDENTITY_COLUMNS, *metrics)
    unscaled, infinite_counts = materialize_with_counts(
        members.with_member(candidate_metrics, tables["members"]).drop("match_cnt"),
        overall=any_infinite(metrics),
        **{name: any_infinite([name]) for name in metrics},
    )
    breakdown = "".join(
        f"; {infinite_counts[name]} in {name}"
        for name in metrics
        if infinite_counts[name]
    )
    level = logging.WARNING if breakdown else logging.INFO
    log.log(
        level,
        "%d rows hold an infinite metric and are not scored%s",
        infinite_counts["overall"],
        breakdown,
    )
    return scale_within_cohort(unscaled, [*period_keys, *COHORT_KEYS], metrics, scale)
