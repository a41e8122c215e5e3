"""Reference SQL for the `quality` jobs."""

from creatorgauge.plans import insight_metrics_sql as insight
from creatorgauge.plans import public_metrics_sql as public
from creatorgauge.plans.ingestion_sql import DAILY_ROWS, WEEKLY_ROWS
from creatorgauge.plans.shared_sql import (
    DAILY_CHANGES,
    WEEK_START,
    CURRENT_FOLLOW_COUNTS,
    WEEK_COLUMNS,
)

SNAPSHOT_COMPLETENESS = f"""
WITH sizes AS (
    SELECT * FROM (
        SELECT 7 AS step, table_name, feed, {WEEK_START} AS start, count(*) AS n FROM ({WEEKLY_ROWS}) GROUP BY ALL
        UNION ALL SELECT 1, table_name, 'connected', load_day, count(*) FROM ({DAILY_ROWS}) GROUP BY ALL)
    WHERE feed IS NOT NULL AND start IS NOT NULL)
SELECT table_name, feed, if(step = 7, strftime(start, '%G-W%V'), start::VARCHAR) AS period,
       coalesce(own.n, 0) AS row_cnt, coalesce(earlier.n, 0) AS prev_row_cnt,
       row_cnt > 0 AND prev_row_cnt > 0 AS usable
FROM (VALUES (7, 'accounts'), (7, 'profile_snapshots'), (7, 'posts'), (7, 'post_counters'),
             (1, 'post_insights'), (1, 'profile_insights'), (1, 'profile_snapshots'), (1, 'follow_events')
     ) expected(step, table_name)
JOIN (SELECT DISTINCT step, feed FROM sizes) USING (step)
JOIN (SELECT DISTINCT step, start FROM sizes) USING (step)
LEFT JOIN sizes own USING (step, table_name, feed, start)
LEFT JOIN (SELECT * REPLACE (start + step AS start) FROM sizes) earlier
    USING (step, table_name, feed, start)"""

POST_COUNTER_RECONCILIATION = f"""
SELECT feed, {WEEK_COLUMNS}, count(DISTINCT post_row) AS post_rows, count(DISTINCT counter_row) AS counter_rows,
       count(DISTINCT media_id) FILTER (post_row IS NOT NULL AND counter_row IS NOT NULL) AS matched_posts,
       count(DISTINCT media_id) FILTER (counter_row IS NULL) AS posts_without_counters,
       count(DISTINCT media_id) FILTER (post_row IS NULL) AS counters_without_post, count(*) AS joined_rows
FROM (SELECT *, row_number() OVER () AS post_row FROM posts)
FULL JOIN (SELECT *, row_number() OVER () AS counter_row FROM post_counters) USING (feed, {WEEK_COLUMNS}, media_id)
GROUP BY ALL"""

UNMATCHED_POSTS_AND_COUNTERS = f"""
SELECT feed, {WEEK_COLUMNS}, media_id, min(acnt_id) AS acnt_id, 'post_counters' AS missing, count(*) AS row_cnt
FROM posts ANTI JOIN post_counters USING (feed, {WEEK_COLUMNS}, media_id) WHERE media_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT feed, {WEEK_COLUMNS}, media_id, NULL, 'posts', count(*)
FROM post_counters ANTI JOIN posts USING (feed, {WEEK_COLUMNS}, media_id) WHERE media_id IS NOT NULL GROUP BY ALL"""

# Maps each audited table to its query and double columns.
AUDITED_METRIC_TABLES = {
    "activity_score_weekly": (
        public.ACTIVITY_SCORE_WEEKLY,
        "avg_upload_interval, activity_score, activity_score_penalty, interval_score",
    ),
    "follower_growth_weekly": (
        public.FOLLOWER_GROWTH_WEEKLY,
        "follow_growth_rate, log_growth_rate",
    ),
    "loyalty_estimated": (public.LOYALTY_ESTIMATED, "follower_retention_rate"),
    "post_efficiency_unconnected": (
        public.POST_EFFICIENCY_UNCONNECTED,
        "avg_post_efficiency",
    ),
    "activity_score_daily": (
        insight.ACTIVITY_SCORE_DAILY,
        "avg_upload_interval, activity_score",
    ),
    "loyalty_observed": (
        insight.LOYALTY_OBSERVED,
        "new_follower, unfollowed, net_gain, unfollow_rate, follower_retention_rate",
    ),
    "post_efficiency_connected": (
        insight.POST_EFFICIENCY_CONNECTED,
        "avg_post_efficiency",
    ),
    "post_popularity": (
        insight.POST_POPULARITY,
        "avg_post_popularity, avg_post_popularity_floor",
    ),
    "ad_efficiency": (insight.AD_EFFICIENCY, "avg_post_efficiency, ad_efficiency"),
}

METRIC_INFINITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS metric_table, count(*) AS row_cnt,
               count(*) FILTER (list_has_any(doubles, ['inf'::DOUBLE, '-inf'::DOUBLE])) AS infinite_rows,
               count(*) FILTER (list_count(doubles) < len(doubles)) AS null_rows
        FROM (SELECT [{double_columns}] AS doubles FROM ({query}))"""
    for table_name, (query, double_columns) in AUDITED_METRIC_TABLES.items()
)

FOLLOW_COUNT_RECONCILIATION = f"""
SELECT acnt_id, count(*) AS day_cnt, count(*) FILTER (follower_change <> reported) AS mismatch_days,
       sum(follower_change)::BIGINT AS observed_change, sum(reported)::BIGINT AS reported_change,
       max(abs(follower_change - reported))::BIGINT AS max_abs_gap
FROM ({DAILY_CHANGES})
JOIN (SELECT acnt_id, base_ymd, sum(gained - lost) AS reported FROM ({CURRENT_FOLLOW_COUNTS}) GROUP BY ALL)
    USING (acnt_id, base_ymd)
GROUP BY ALL"""

PUBLIC_VS_INSIGHT_COUNTERS = """
SELECT base_ymd, acnt_id, count(*) AS matched_posts, count(p + i) AS compared_posts,
       coalesce(sum(p) FILTER (i IS NOT NULL), 0)::BIGINT AS public_likes,
       coalesce(sum(i) FILTER (p IS NOT NULL), 0)::BIGINT AS insight_likes,
       count(*) FILTER (p <> i) AS differing_posts
FROM (SELECT base_ymd, media_id, max(like_cnt) AS p FROM post_counters GROUP BY ALL)
JOIN (SELECT reg_date::DATE AS base_ymd, acnt_id, media_id, max(like_cnt) AS i
      FROM post_insights GROUP BY ALL)
    USING (base_ymd, media_id)
WHERE acnt_id IS NOT NULL GROUP BY ALL"""

INSIGHT_GAP_AUDIT = """
SELECT load_day, acnt_id, count(*) AS post_rows, count(DISTINCT media_id) AS post_cnt,
       count(DISTINCT media_id) FILTER (forms > 1) AS conflicting_posts,
       count(*) FILTER (like_cnt IS NULL) AS hidden_like_rows,
       count(*) FILTER (list_count(counters) < 6) AS incomplete_rows,
       count(*) FILTER (views_cnt = 0 AND reach_cnt > 0) AS zero_view_rows
FROM (SELECT *, count(DISTINCT counters::VARCHAR) OVER (PARTITION BY load_day, acnt_id, media_id) AS forms
      FROM (SELECT *, reg_date::DATE AS load_day,
                   [like_cnt, cmnt_cnt, share_cnt, save_cnt, views_cnt, reach_cnt] AS counters
            FROM post_insights WHERE acnt_id IS NOT NULL))
GROUP BY ALL"""
