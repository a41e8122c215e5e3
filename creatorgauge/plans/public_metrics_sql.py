"""Reference SQL for the `public_metrics` jobs."""

from creatorgauge.plans.shared_sql import (
    ACCOUNT_SALES,
    WEEK_START,
    ORDERS_PER_EFFICIENCY,
    POSTED_AT,
    WEEK_COLUMNS,
    WEEKLY_PROFILES,
    divide_sql,
    round_two_decimals_sql,
    first_row_per_key_sql,
    tier_sql,
)

IMPUTED_POST_COUNTERS = f"""
SELECT {WEEK_COLUMNS}, {WEEK_START} AS monday, acnt_id, media_id,
       coalesce(c.like_cnt, ceil(avg(c.like_cnt) OVER account)::BIGINT) AS like_cnt,
       coalesce(c.cmnt_cnt, ceil(avg(c.cmnt_cnt) OVER account)::BIGINT) AS cmnt_cnt
FROM posts LEFT JOIN post_counters c USING ({WEEK_COLUMNS}, media_id)
WINDOW account AS (PARTITION BY {WEEK_COLUMNS}, acnt_id)
QUALIFY avg(c.like_cnt) OVER account > 1"""

CLEAN_POSTS_UNCONNECTED = f"""
SELECT p.iso_year, p.iso_week, p.acnt_id, acnt_nm, follower_cnt, media_id, like_cnt, cmnt_cnt
FROM ({IMPUTED_POST_COUNTERS}) p JOIN ({WEEKLY_PROFILES}) a ON a.acnt_id = p.acnt_id AND a.monday + 7 = p.monday
WHERE acnt_conn_yn = 'N' AND media_cnt IS DISTINCT FROM 0"""

MEDIAN_FILLED_POSTS = f"""
SELECT {WEEK_COLUMNS}, acnt_id, media_id,
       coalesce(c.like_cnt::DOUBLE, median(c.like_cnt) OVER (PARTITION BY {WEEK_COLUMNS}, acnt_id), 0) AS like_cnt,
       cmnt_cnt, c.like_cnt IS NULL AS was_filled
FROM posts JOIN post_counters c USING ({WEEK_COLUMNS}, media_id) WHERE acnt_id IS NOT NULL"""

FULLY_VISIBLE_ACCOUNTS = f"""
SELECT {WEEK_COLUMNS}, acnt_id, count(*) AS post_rows, avg(like_cnt) AS avg_like_cnt, avg(cmnt_cnt) AS avg_cmnt_cnt
FROM posts LEFT JOIN post_counters USING ({WEEK_COLUMNS}, media_id) WHERE acnt_id IS NOT NULL
GROUP BY ALL HAVING bool_and(like_cnt IS NOT NULL)"""

LATEST_POSTS_PER_ACCOUNT = f"""
SELECT acnt_id, (row_number() OVER (PARTITION BY acnt_id ORDER BY posted_at DESC, media_id))::INT AS recency,
       media_id, posted_at, media_cn
FROM (SELECT acnt_id, media_id, min({POSTED_AT}) AS posted_at,
             first(media_cn ORDER BY iso_year DESC, iso_week DESC, media_cn DESC NULLS LAST) AS media_cn
      FROM posts WHERE acnt_id IS NOT NULL AND media_id IS NOT NULL AND {POSTED_AT} IS NOT NULL
      GROUP BY ALL)
QUALIFY recency <= 25"""

MEDIAN_LIKES_WEEKLY = f"""
SELECT {WEEK_COLUMNS}, acnt_id, count(*) AS post_rows, count(*) - count(like_cnt) AS hidden_rows,
       avg(like_cnt) AS avg_like_cnt, median(like_cnt) AS median_like_cnt
FROM posts JOIN post_counters USING ({WEEK_COLUMNS}, media_id) WHERE acnt_id IS NOT NULL GROUP BY ALL"""

POST_GAPS = f"""
SELECT *, (epoch_us(posted_at) - epoch_us(lag(posted_at) OVER in_order)) // 86400000000 AS gap_days
FROM (SELECT acnt_id, media_id, min({POSTED_AT}) AS posted_at FROM posts GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL WINDOW in_order AS (PARTITION BY acnt_id ORDER BY posted_at, media_id)"""


def build_posting_activity_sql(period_columns: str, distinct_posts_query: str) -> str:
    return f"""
SELECT {period_columns}, acnt_id, count(*) AS post_cnt,
       if(avg(gap) = 0, 0.1, avg(gap)) AS avg_upload_interval, 100 / avg_upload_interval AS activity_score
FROM (SELECT *, (epoch_us(posted_at) - epoch_us(lag(posted_at) OVER in_order)) // 86400000000 AS gap
      FROM ({distinct_posts_query}) WHERE acnt_id IS NOT NULL AND posted_at IS NOT NULL
      WINDOW in_order AS (PARTITION BY {period_columns}, acnt_id ORDER BY posted_at))
GROUP BY {period_columns}, acnt_id HAVING count(*) >= 2"""


DISTINCT_POSTS = f"""
SELECT {WEEK_COLUMNS}, acnt_id, media_id, media_cn, min({POSTED_AT}) AS posted_at FROM posts GROUP BY ALL"""

ACTIVITY_SCORE_WEEKLY = f"""
SELECT *, 1 / (avg_upload_interval + 1) AS activity_score_penalty, avg_upload_interval / 100 AS interval_score
FROM ({build_posting_activity_sql(WEEK_COLUMNS, DISTINCT_POSTS)})"""

WEEKLY_COUNTS = first_row_per_key_sql(
    f"(SELECT *, {WEEK_START} AS monday FROM profile_snapshots)",
    "monday, acnt_id",
    "base_ymd, follower_cnt, media_cnt",
)

WEEK_PAIRS = f"""
SELECT b.iso_year, b.iso_week, b.acnt_id, a.follower_cnt AS f0, b.follower_cnt AS f1,
       ln(1 + if(f0 >= 0, f0, NULL)) AS log0, ln(1 + if(f1 >= 0, f1, NULL)) AS log1,
       b.media_cnt - a.media_cnt AS influencer_activity
FROM ({WEEKLY_COUNTS}) a JOIN ({WEEKLY_COUNTS}) b ON a.acnt_id = b.acnt_id AND a.monday + 7 = b.monday"""

FOLLOWER_GROWTH_WEEKLY = f"""
SELECT {WEEK_COLUMNS}, acnt_id, f0 AS prev_follower_cnt, f1 AS follower_cnt,
       {divide_sql("f1 - f0", "f0")} * 100 AS follow_growth_rate,
       {divide_sql("log1 - log0", "log0")} * 100 AS log_growth_rate, influencer_activity
FROM ({WEEK_PAIRS})"""

LOYALTY_ESTIMATED = f"""
SELECT {WEEK_COLUMNS}, acnt_id, f1 - f0 AS follower_change, if(f1 < f0, 0, f1 - f0) AS new_follower,
       f0 + new_follower - f1 AS unfollowed,
       {round_two_decimals_sql(divide_sql("f0 - unfollowed", "f0") + " * 100")} AS follower_retention_rate
FROM ({WEEK_PAIRS})"""

POST_EFFICIENCY_UNCONNECTED = f"""
SELECT {WEEK_COLUMNS}, acnt_id, acnt_nm, follower_cnt, count(*) AS post_rows,
       {divide_sql("avg(like_cnt + cmnt_cnt)", "follower_cnt")} * 100 AS avg_post_efficiency
FROM ({CLEAN_POSTS_UNCONNECTED}) GROUP BY {WEEK_COLUMNS}, acnt_id, acnt_nm, follower_cnt"""


def build_public_metrics_sql(efficiency_query: str) -> str:
    return f"""
SELECT * FROM (
    SELECT {WEEK_COLUMNS}, acnt_id, acnt_nm, {tier_sql("e.follower_cnt")} AS influencer_scale_type,
           activity_score, follow_growth_rate, follower_retention_rate, avg_post_efficiency
    FROM ({efficiency_query}) e
    JOIN ({ACTIVITY_SCORE_WEEKLY}) USING ({WEEK_COLUMNS}, acnt_id)
    JOIN ({FOLLOWER_GROWTH_WEEKLY}) USING ({WEEK_COLUMNS}, acnt_id)
    JOIN ({LOYALTY_ESTIMATED}) USING ({WEEK_COLUMNS}, acnt_id))
WHERE COLUMNS(*) IS NOT NULL"""


RAW_SCORES_UNCONNECTED = build_public_metrics_sql(POST_EFFICIENCY_UNCONNECTED)

RAW_SCORES_WITH_ADS = f"""
SELECT r.*, {ORDERS_PER_EFFICIENCY} AS ad_efficiency
FROM ({RAW_SCORES_UNCONNECTED}) r JOIN ({ACCOUNT_SALES}) USING (acnt_id)"""
