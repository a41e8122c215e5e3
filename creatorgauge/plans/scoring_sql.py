"""Reference SQL for the `scoring` jobs on the default run date."""

from creatorgauge.plans.insight_metrics_sql import (
    RAW_SCORES_CONNECTED,
    build_insight_metrics_sql,
)
from creatorgauge.plans.membership_sql import (
    DECLARED_INTERESTS,
    FIRST_MEMBER_PER_HANDLE,
    HANDLE,
    MEMBER_COLUMNS,
    MEMBER_INTERESTS,
)
from creatorgauge.plans.public_metrics_sql import (
    IMPUTED_POST_COUNTERS,
    RAW_SCORES_UNCONNECTED,
    build_public_metrics_sql,
)
from creatorgauge.plans.shared_sql import (
    ACCOUNT_SALES,
    ORDERS_PER_EFFICIENCY,
    RUN_LOAD_DAY_FILTER,
    RUN_WEEK_FILTER,
    WEEK_COLUMNS,
    WEEKLY_PROFILES,
    divide_sql,
    all_finite_sql,
    restrict_to_feeds,
    first_row_per_key_sql,
    scale_scores_sql,
    position,
    wide_tier_sql,
)

BASE_METRICS = (
    "activity_score",
    "follow_growth_rate",
    "follower_retention_rate",
    "avg_post_efficiency",
)
METRICS_WITH_AD_EFFICIENCY = (*BASE_METRICS, "ad_efficiency")
CONNECTED_METRICS = (*BASE_METRICS, "avg_post_popularity", "ad_efficiency")
COHORT_COLUMNS = "main_category, influencer_scale_type"

HANDLE_INTERESTS = f"""
SELECT handle AS acnt_nm, arg_min(main_interest_category, uid) AS main_interest_category
FROM ({MEMBER_INTERESTS}) WHERE NOT connected GROUP BY handle"""

ACCOUNT_INTERESTS = f"""
SELECT ig_user_id AS acnt_id, arg_min(main_interest_category, uid) AS main_interest_category
FROM ({MEMBER_INTERESTS}) WHERE connected GROUP BY ig_user_id"""

IS_LINKED = "acnt_id IN (SELECT ig_user_id FROM members WHERE ig_user_id <> '')"


def labelled_candidates_sql(query: str, metrics: tuple[str, ...]) -> str:
    labels_query = first_row_per_key_sql(
        "category_labels", "acnt_id", "main_category, top_3_category"
    )
    return f"""
SELECT r.*, main_category, top_3_category FROM ({query}) r JOIN ({labels_query}) USING (acnt_id)
WHERE main_category IS NOT NULL AND {all_finite_sql(metrics)}"""


def score_candidates_sql(
    candidates_query: str, period_columns: str, score_columns: str
) -> str:
    return f"""
SELECT {period_columns}, acnt_id, acnt_nm, influencer_scale_type, main_interest_category, main_category,
       top_3_category, {score_columns}, {MEMBER_COLUMNS}
FROM ({candidates_query}) LEFT JOIN ({FIRST_MEMBER_PER_HANDLE}) m ON m.add1 = acnt_nm"""


def filter_run_week(weekly_query: str) -> str:
    return f"SELECT * EXCLUDE ({WEEK_COLUMNS}) FROM ({weekly_query}) WHERE {RUN_WEEK_FILTER}"


def filter_run_day(daily_query: str) -> str:
    return (
        f"SELECT * EXCLUDE (load_day) FROM ({daily_query}) WHERE {RUN_LOAD_DAY_FILTER}"
    )


BASE_SCORE_COLUMNS = scale_scores_sql(BASE_METRICS, f"{WEEK_COLUMNS}, {COHORT_COLUMNS}")
CONNECTED_SCORE_COLUMNS = scale_scores_sql(
    CONNECTED_METRICS, f"load_day, {COHORT_COLUMNS}"
)

UNCONNECTED_CANDIDATES = labelled_candidates_sql(
    f"""SELECT * FROM ({restrict_to_feeds(RAW_SCORES_UNCONNECTED)}) JOIN ({HANDLE_INTERESTS}) USING (acnt_nm)
        WHERE NOT {IS_LINKED}""",
    BASE_METRICS,
)
WEEKLY_UNCONNECTED_SCORES = score_candidates_sql(
    UNCONNECTED_CANDIDATES, WEEK_COLUMNS, BASE_SCORE_COLUMNS
)
SCORE_UNCONNECTED_ACCOUNTS = filter_run_week(WEEKLY_UNCONNECTED_SCORES)

SCORE_UNCONNECTED_CLEAN_HANDLES = f"""
SELECT s.* REPLACE (m.uid AS member_uid, m.user_id AS user_id, m.add1_connected AS is_connected)
FROM ({SCORE_UNCONNECTED_ACCOUNTS}) s JOIN members m ON {HANDLE} = acnt_nm
QUALIFY m.uid = min(m.uid) OVER (PARTITION BY acnt_id)"""

EXTERNAL_CANDIDATES = labelled_candidates_sql(
    f"""SELECT *, '뷰티' AS main_interest_category
        FROM ({restrict_to_feeds(RAW_SCORES_UNCONNECTED, "'external', 'external_2'")}) WHERE NOT {IS_LINKED}""",
    BASE_METRICS,
)
SCORE_EXTERNAL_ACCOUNTS = filter_run_week(
    score_candidates_sql(EXTERNAL_CANDIDATES, WEEK_COLUMNS, BASE_SCORE_COLUMNS)
)

TRACKED_EFFICIENCY = f"""
SELECT p.iso_year, p.iso_week, p.acnt_id, earlier.acnt_nm, earlier.follower_cnt,
       {divide_sql("avg(like_cnt + cmnt_cnt)", "any_value(later.follower_cnt)")} * 100 AS avg_post_efficiency
FROM ({IMPUTED_POST_COUNTERS}) p
JOIN ({WEEKLY_PROFILES}) later ON later.acnt_id = p.acnt_id AND later.monday = p.monday
JOIN ({WEEKLY_PROFILES}) earlier ON earlier.acnt_id = p.acnt_id AND earlier.monday + 7 = p.monday
WHERE later.media_cnt IS DISTINCT FROM 0 GROUP BY ALL"""

# Maps each weekly table to its deduplication keys within a week and its tie-breaker columns.
WEEKLY_KEYS_AND_ORDER = {
    "accounts": (
        "acnt_id, acnt_nm",
        "acnt_conn_yn, follower_cnt, follow_cnt, media_cnt, feed",
    ),
    "profile_snapshots": (
        "base_ymd, acnt_id",
        "follower_cnt, media_cnt, feed, reg_date",
    ),
    "posts": ("acnt_id, media_id, media_cn", "reg_dt, feed"),
    "post_counters": ("base_ymd, media_id", "like_cnt, cmnt_cnt, feed"),
}
DEDUPLICATED_OWN_FEED = ", ".join(
    f"""{table} AS (SELECT * FROM main.{table} WHERE feed = 'own'
                    QUALIFY row_number() OVER (PARTITION BY {WEEK_COLUMNS}, {keys} ORDER BY {order_by}) = 1)"""
    for table, (keys, order_by) in WEEKLY_KEYS_AND_ORDER.items()
)
TRACKED_CANDIDATES = labelled_candidates_sql(
    f"""SELECT r.*, coalesce(i.main_interest_category, '뷰티') AS main_interest_category,
               if(stat_uid IS NULL, 0, {ORDERS_PER_EFFICIENCY}) AS ad_efficiency
        FROM (WITH {DEDUPLICATED_OWN_FEED} {build_public_metrics_sql(TRACKED_EFFICIENCY)}) r
        LEFT JOIN ({HANDLE_INTERESTS}) i USING (acnt_nm) LEFT JOIN ({ACCOUNT_SALES}) USING (acnt_id)""",
    METRICS_WITH_AD_EFFICIENCY,
)
TRACKED_SCORE_COLUMNS = f"""
coalesce(5 - (1 + 4 * {position("activity_score", f"{WEEK_COLUMNS}, {COHORT_COLUMNS}")}), 3) AS activity_score,
{scale_scores_sql(METRICS_WITH_AD_EFFICIENCY[1:], f"{WEEK_COLUMNS}, {COHORT_COLUMNS}")}"""
SCORE_ALL_TRACKED_ACCOUNTS = filter_run_week(
    score_candidates_sql(TRACKED_CANDIDATES, WEEK_COLUMNS, TRACKED_SCORE_COLUMNS)
)

CONNECTED_CANDIDATES = labelled_candidates_sql(
    f"SELECT * FROM ({RAW_SCORES_CONNECTED}) JOIN ({ACCOUNT_INTERESTS}) USING (acnt_id)",
    CONNECTED_METRICS,
)
DAILY_CONNECTED_SCORES = score_candidates_sql(
    CONNECTED_CANDIDATES, "load_day", CONNECTED_SCORE_COLUMNS
)
SCORE_CONNECTED_ACCOUNTS = filter_run_day(DAILY_CONNECTED_SCORES)

WIDE_TIER_CANDIDATES = labelled_candidates_sql(
    f"""SELECT r.*, if(declared IS NULL, '뷰티', split_part(declared, '@', 1)) AS main_interest_category
        FROM ({build_insight_metrics_sql(wide_tier_sql("e.follower_cnt"), "avg_post_popularity_floor")}) r
        JOIN ({DECLARED_INTERESTS}) ON ig_user_id = acnt_id AND ig_user_id <> ''
        QUALIFY row_number() OVER (PARTITION BY load_day, acnt_id ORDER BY acnt_nm, uid) = 1""",
    CONNECTED_METRICS,
)
SCORE_CONNECTED_WIDE_TIERS = filter_run_day(
    score_candidates_sql(WIDE_TIER_CANDIDATES, "load_day", CONNECTED_SCORE_COLUMNS)
)
