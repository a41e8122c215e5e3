"""SQL equivalents of the `posts` streaming tables once all input has been processed."""

from creatorgauge.plans.shared_sql import MAIN_CATEGORIES, POSTED_AT

STREAM_NEW_POSTS = f"""
SELECT DISTINCT acnt_id, media_id, {POSTED_AT} AS posted_at FROM posts
WHERE acnt_id IS NOT NULL AND media_id IS NOT NULL AND posted_at IS NOT NULL"""

STREAM_LATEST_POST_INSIGHTS = """
SELECT acnt_id, media_id, reg_date, like_cnt, cmnt_cnt, share_cnt, save_cnt, views_cnt, reach_cnt
FROM post_insights WHERE acnt_id IS NOT NULL AND media_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY acnt_id, media_id
    ORDER BY reg_date DESC, like_cnt DESC, cmnt_cnt DESC, share_cnt DESC, save_cnt DESC,
             views_cnt DESC, reach_cnt DESC) = 1"""

STREAM_CATEGORY_ENGAGEMENT = f"""
SELECT reg_date::DATE AS load_day, coalesce(c.main_category, 'unlabelled') AS main_category,
       count(*) AS post_rows,
       sum(list_sum([0, like_cnt, cmnt_cnt, share_cnt, save_cnt]))::BIGINT AS engagement_sum,
       sum(coalesce(views_cnt, 0))::BIGINT AS views_sum
FROM post_insights LEFT JOIN ({MAIN_CATEGORIES}) c USING (acnt_id) GROUP BY ALL"""

STREAM_LIKE_MILESTONES = """
SELECT media_id, milestone::BIGINT AS milestone, day AS reached_on, like_cnt
FROM (SELECT media_id, day, max(like_cnt) AS like_cnt
      FROM (SELECT media_id, base_ymd AS day, like_cnt FROM post_counters
            UNION ALL SELECT media_id, reg_date::DATE, like_cnt FROM post_insights)
      WHERE media_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
JOIN (VALUES (100), (1000), (10000), (100000)) AS milestones(milestone) ON like_cnt >= milestone
QUALIFY day = min(day) OVER (PARTITION BY media_id, milestones.milestone)"""
