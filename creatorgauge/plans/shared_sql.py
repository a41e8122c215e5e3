"""SQL fragments shared by the reference queries.

The queries compute each result directly with window functions and full joins, without the Spark
jobs' optimizations. This makes them an independent check, but suitable only for small datasets.
"""

from __future__ import annotations

from collections.abc import Sequence

WEEK_COLUMNS = "iso_year, iso_week"
RUN_WEEK_FILTER = "iso_year = 2025 AND iso_week = 1"
PREVIOUS_WEEK_FILTER = "iso_year = 2024 AND iso_week = 52"
RUN_LOAD_DAY_FILTER = "load_day = DATE '2024-12-26'"

WEEK_START = (
    "(date_trunc('week', make_date(iso_year, 1, 4))::DATE + (iso_week - 1) * 7)"
)
POSTED_AT = """
CASE WHEN regexp_full_match(reg_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+]0000')
      AND reg_dt NOT LIKE '0000%'
     THEN try_strptime(reg_dt, '%Y-%m-%dT%H:%M:%S+0000') END"""


def divide_sql(numerator: str, denominator: str) -> str:
    return f"""
        CASE WHEN ({denominator}) <> 0 THEN ({numerator})::DOUBLE / ({denominator})
             WHEN ({denominator}) = 0 AND ({numerator}) > 0 THEN 'infinity'::DOUBLE
             WHEN ({denominator}) = 0 AND ({numerator}) < 0 THEN '-infinity'::DOUBLE END"""


def round_two_decimals_sql(value: str) -> str:
    return f"CASE WHEN isinf({value}) THEN {value} ELSE round_even(({value}) * 100, 0) / 100 END"


def tier_sql(
    follower_count: str, thresholds: Sequence[int] = (1000, 10000, 100000, 500000)
) -> str:
    return f"""
        CASE WHEN {follower_count} < {thresholds[0]} THEN 'nano' WHEN {follower_count} <= {thresholds[1]} THEN 'micro'
             WHEN {follower_count} <= {thresholds[2]} THEN 'mid' WHEN {follower_count} <= {thresholds[3]} THEN 'macro'
             WHEN {follower_count} > {thresholds[3]} THEN 'mega' END"""


def wide_tier_sql(follower_count: str) -> str:
    return tier_sql(follower_count, (10000, 50000, 500000, 1000000))


def all_finite_sql(metrics: Sequence[str]) -> str:
    return " AND ".join(f"isfinite({metric})" for metric in metrics)


def position(metric: str, cohort_columns: str) -> str:
    """Build SQL that min-max scales a metric to [0, 1] within its cohort, giving null if min equals max."""
    cohort_min, cohort_max = (
        f"{agg}({metric}) OVER (PARTITION BY {cohort_columns})"
        for agg in ("min", "max")
    )
    return f"(({metric} - {cohort_min}) / nullif({cohort_max} - {cohort_min}, 0))"


def scale_scores_sql(metrics: Sequence[str], cohort_columns: str, tie: int = 3) -> str:
    return ", ".join(
        f"coalesce(1 + 4 * {position(metric, cohort_columns)}, {tie}) AS {metric}"
        for metric in metrics
    )


def first_row_per_key_sql(table: str, keys: str, order_by: str) -> str:
    """Build a query that keeps the first row per key. DuckDB sorts nulls last."""
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def restrict_to_feeds(query: str, feeds: str = "'own'") -> str:
    """Wrap a query in CTEs that filter the weekly tables to the given feeds."""
    filtered_ctes = ", ".join(
        f"{table} AS (SELECT * FROM main.{table} WHERE feed IN ({feeds}))"
        for table in ("accounts", "profile_snapshots", "posts", "post_counters")
    )
    return f"WITH {filtered_ctes} SELECT * FROM ({query})"


WEEKLY_PROFILES = first_row_per_key_sql(
    f"(SELECT *, {WEEK_START} AS monday FROM accounts WHERE acnt_id IS NOT NULL)",
    "monday, acnt_id",
    "acnt_nm, acnt_conn_yn, follower_cnt, follow_cnt, media_cnt",
)

LOADED_COUNTS = first_row_per_key_sql(
    "(SELECT reg_date::DATE AS load_day, acnt_id, base_ymd, follower_cnt, media_cnt FROM profile_snapshots)",
    "load_day, acnt_id",
    "base_ymd, follower_cnt, media_cnt",
)

DAILY_FOLLOWERS = """
SELECT acnt_id, base_ymd, min(follower_cnt) AS follower_cnt FROM profile_snapshots
WHERE reg_date IS NOT NULL AND acnt_id IS NOT NULL AND base_ymd IS NOT NULL AND follower_cnt IS NOT NULL
GROUP BY ALL"""

DAILY_CHANGES = f"""
SELECT b.acnt_id, b.base_ymd, a.follower_cnt AS prev_follower_cnt,
       b.follower_cnt - a.follower_cnt AS follower_change
FROM ({DAILY_FOLLOWERS}) a
JOIN ({DAILY_FOLLOWERS}) b ON a.acnt_id = b.acnt_id AND a.base_ymd + 1 = b.base_ymd"""

CURRENT_FOLLOW_COUNTS = """
SELECT acnt_id, base_ymd,
       if(follow_type_nm = 'FOLLOWER', follow_unfollow_cnt, 0) AS gained,
       if(follow_type_nm = 'NON_FOLLOWER', follow_unfollow_cnt, 0) AS lost
FROM follow_events
WHERE acnt_id IS NOT NULL AND base_ymd IS NOT NULL AND follow_unfollow_cnt IS NOT NULL
  AND follow_type_nm IN ('FOLLOWER', 'NON_FOLLOWER')
QUALIFY row_number() OVER (
    PARTITION BY acnt_id, base_ymd, follow_type_nm ORDER BY reg_date DESC, follow_unfollow_cnt DESC) = 1"""

MAIN_CATEGORIES = """
SELECT acnt_id, min(main_category) AS main_category FROM category_labels
WHERE main_category IS NOT NULL GROUP BY ALL"""

LATEST_SALES = """
SELECT s.uid AS stat_uid, member_uid, add1, s.user_id, storeid, regdate,
       total_visit, total_order, match_total_price
FROM seller_stats s JOIN members m ON m.uid = s.member_uid
WHERE add1 IN (SELECT acnt_nm FROM accounts WHERE feed = 'own')
QUALIFY regdate = max(regdate) OVER (PARTITION BY member_uid)"""

ACCOUNT_SALES = f"""
SELECT acnt_id, stat_uid, member_uid, total_order
FROM ({LATEST_SALES}) JOIN category_labels ON acnt_nm = add1
WHERE user_id IS NOT NULL AND storeid IS NOT NULL AND total_visit IS NOT NULL
  AND total_order <> 0 AND match_total_price <> 0
QUALIFY row_number() OVER (PARTITION BY acnt_id ORDER BY stat_uid DESC) = 1"""

ORDERS_PER_EFFICIENCY = divide_sql("total_order", "avg_post_efficiency")
