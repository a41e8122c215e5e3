"""SQL equivalents of the jobs in `insight_metrics`."""

from creatorgauge.plans.public_metrics_sql import build_posting_activity_sql
from creatorgauge.plans.shared_sql import (
    ACCOUNT_SALES,
    LOADED_COUNTS,
    ORDERS_PER_EFFICIENCY,
    WEEK_COLUMNS,
    WEEKLY_PROFILES,
    divide_sql,
    round_two_decimals_sql,
    first_row_per_key_sql,
    tier_sql,
)

IMPUTED_COUNTERS = ", ".join(
    f"coalesce(i.{name}, ceil(avg(i.{name}) OVER account)::BIGINT) AS {name}"
    for name in (
        "like_cnt",
        "cmnt_cnt",
        "share_cnt",
        "save_cnt",
        "views_cnt",
        "reach_cnt",
    )
)
ENGAGEMENT = "(like_cnt + cmnt_cnt + save_cnt + share_cnt)"

IMPUTED_INSIGHTS = f"""
SELECT load_day, i.acnt_id, acnt_nm, follower_cnt, media_cnt, media_id, {IMPUTED_COUNTERS}
FROM (SELECT *, reg_date::DATE AS load_day FROM post_insights) i
JOIN (SELECT * REPLACE (load_day + 1 AS load_day) FROM ({LOADED_COUNTS})) USING (load_day, acnt_id)
WHERE media_cnt IS DISTINCT FROM 0
  AND EXISTS (SELECT 1 FROM profile_insights p WHERE p.acnt_id = i.acnt_id AND p.reg_date::DATE = i.load_day)
WINDOW account AS (PARTITION BY load_day, i.acnt_id)
QUALIFY avg(i.like_cnt) OVER account > 1"""

CLEAN_POSTS_CONNECTED = f"SELECT * EXCLUDE (media_cnt) FROM ({IMPUTED_INSIGHTS})"

CLEAN_LISTED_POSTS_CONNECTED = f"""
SELECT {WEEK_COLUMNS}, a.acnt_id, a.acnt_nm, follower_cnt, p.media_id, {IMPUTED_COUNTERS}
FROM ({WEEKLY_PROFILES}) a JOIN posts p USING ({WEEK_COLUMNS}, acnt_id)
LEFT JOIN LATERAL (
    FROM post_insights l WHERE l.media_id = p.media_id AND yearweek(reg_date) <= 100 * p.iso_year + p.iso_week
    ORDER BY reg_date DESC, like_cnt DESC, cmnt_cnt DESC, share_cnt DESC, save_cnt DESC, views_cnt DESC, reach_cnt DESC
    LIMIT 1) i ON true
WHERE acnt_conn_yn = 'Y' AND media_cnt IS DISTINCT FROM 0
WINDOW account AS (PARTITION BY {WEEK_COLUMNS}, a.acnt_id)
QUALIFY avg(i.like_cnt) OVER account > 1"""

ACTIVITY_SCORE_DAILY = build_posting_activity_sql(
    "load_day",
    """SELECT reg_date::DATE AS load_day, acnt_id, media_id, media_cn, min(reg_dt) AS posted_at
       FROM post_insights GROUP BY ALL""",
)

FOLLOW_REPORT_KEYS = "load_day, acnt_id, base_ymd, acnt_nm"

REPORTED_FOLLOWS = """
SELECT reg_date::DATE AS load_day, acnt_id, base_ymd, acnt_nm,
       coalesce(avg(follow_unfollow_cnt) FILTER (follow_type_nm = 'FOLLOWER'), 0) AS n,
       coalesce(avg(follow_unfollow_cnt) FILTER (follow_type_nm = 'NON_FOLLOWER'), 0) AS u
FROM follow_events WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

REPORTS_WITH_FOLLOWER_COUNT = f"""
SELECT r.*, follower_cnt AS f FROM ({REPORTED_FOLLOWS}) r JOIN ({LOADED_COUNTS}) USING (load_day, acnt_id)
WHERE follower_cnt IS NOT NULL"""

LOYALTY_OBSERVED = f"""
SELECT {FOLLOW_REPORT_KEYS}, n AS new_follower, u AS unfollowed, f AS follower_cnt, n - u AS net_gain,
       {divide_sql("u", "f")} * 100 AS unfollow_rate, {divide_sql("n - u", "f")} * 100 AS follower_retention_rate
FROM ({REPORTS_WITH_FOLLOWER_COUNT})"""

LOYALTY_VARIANTS = f"""
SELECT {FOLLOW_REPORT_KEYS}, 100 - {divide_sql("u", "f")} * 100 AS stay_rate,
       {divide_sql("n - u", "f + n")} * 100 AS net_gain_rate,
       {divide_sql("f - (n - u)", "f")} * 100 AS prior_base_rate,
       {divide_sql("f - u", "f")} * 100 AS retained_rate
FROM ({REPORTS_WITH_FOLLOWER_COUNT})"""

CHURN_BANDS = f"""
SELECT {FOLLOW_REPORT_KEYS}, n AS new_follower, u AS unfollowed, {round_two_decimals_sql(divide_sql("u", "n + 0.00001"))} AS churn_ratio,
       CASE WHEN churn_ratio <= -0.1 THEN NULL WHEN churn_ratio <= 0.5 THEN 'High'
            WHEN churn_ratio <= 1 THEN 'Moderate' WHEN churn_ratio <= 2 THEN 'Low'
            ELSE 'Critical' END AS loyalty_band
FROM ({REPORTED_FOLLOWS})"""

POST_EFFICIENCY_CONNECTED = f"""
SELECT load_day, acnt_id, follower_cnt, count(*) AS post_rows,
       {divide_sql(f"avg{ENGAGEMENT}", "follower_cnt")} * 100 AS avg_post_efficiency
FROM ({IMPUTED_INSIGHTS}) GROUP BY load_day, acnt_id, follower_cnt"""

POST_POPULARITY = f"""
SELECT load_day, acnt_id, avg({ENGAGEMENT} / nullif(views_cnt, 0) * 100) AS avg_post_popularity,
       avg({ENGAGEMENT} / if(views_cnt = 0, 1, views_cnt) * 100) AS avg_post_popularity_floor
FROM ({IMPUTED_INSIGHTS}) GROUP BY ALL"""

FOLLOWER_ENGAGEMENT_RATE = f"""
SELECT load_day, acnt_id, engagement_sum,
       {divide_sql("engagement_sum", "media_cnt::HUGEINT * follower_cnt")} * 100 AS rate_by_media_cnt,
       {divide_sql("engagement_sum", "observed::HUGEINT * follower_cnt")} * 100 AS rate_by_observed_posts
FROM (SELECT load_day, acnt_id, media_cnt, follower_cnt, count(media_id) AS observed,
             sum(coalesce(like_cnt, 0) + coalesce(cmnt_cnt, 0) + coalesce(share_cnt, 0)
                 + coalesce(save_cnt, 0))::BIGINT AS engagement_sum
      FROM ({IMPUTED_INSIGHTS}) GROUP BY ALL)"""

AD_EFFICIENCY = f"""
SELECT load_day, acnt_id, stat_uid, member_uid, total_order, avg_post_efficiency,
       {ORDERS_PER_EFFICIENCY} AS ad_efficiency
FROM ({POST_EFFICIENCY_CONNECTED}) JOIN ({ACCOUNT_SALES}) USING (acnt_id)
WHERE avg_post_efficiency IS NOT NULL"""


def build_insight_metrics_sql(tier_expr: str, popularity_column: str) -> str:
    first_report_sql = first_row_per_key_sql(
        f"({LOYALTY_OBSERVED})", "load_day, acnt_id", "base_ymd, acnt_nm"
    )
    return f"""
SELECT * FROM (
    SELECT load_day, acnt_id, handles.acnt_nm, {tier_expr} AS influencer_scale_type, activity_score,
           {divide_sql("later.follower_cnt - e.follower_cnt", "e.follower_cnt")} * 100 AS follow_growth_rate,
           follower_retention_rate, e.avg_post_efficiency, p.{popularity_column} AS avg_post_popularity,
           coalesce(ads.ad_efficiency, 0) AS ad_efficiency
    FROM ({POST_EFFICIENCY_CONNECTED}) e
    JOIN (SELECT DISTINCT reg_date::DATE AS load_day, acnt_id, acnt_nm FROM post_insights) handles
        USING (load_day, acnt_id)
    JOIN ({ACTIVITY_SCORE_DAILY}) USING (load_day, acnt_id)
    JOIN ({POST_POPULARITY}) p USING (load_day, acnt_id)
    JOIN ({first_report_sql}) USING (load_day, acnt_id)
    JOIN ({LOADED_COUNTS}) later USING (load_day, acnt_id)
    LEFT JOIN ({AD_EFFICIENCY}) ads USING (load_day, acnt_id))
WHERE COLUMNS(*) IS NOT NULL"""


RAW_SCORES_CONNECTED = build_insight_metrics_sql(
    tier_sql("e.follower_cnt"), "avg_post_popularity"
)
