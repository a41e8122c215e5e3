"""Reference SQL queries for the exact values that the `benchmarks` jobs approximate."""

from creatorgauge.plans.public_metrics_sql import FOLLOWER_GROWTH_WEEKLY
from creatorgauge.plans.shared_sql import MAIN_CATEGORIES, WEEK_COLUMNS, tier_sql

CATEGORY = "coalesce(c.main_category, 'unlabelled') AS main_category"

EXACT_CATEGORY_COVERAGE = f"""
SELECT main_category, period, count(*) AS row_cnt, count(DISTINCT acnt_id) AS accounts,
       count(DISTINCT media_id) AS posts
FROM (SELECT acnt_id, media_id, {CATEGORY}, unnest([printf('%d-W%02d', {WEEK_COLUMNS}), 'all']) AS period
      FROM posts LEFT JOIN ({MAIN_CATEGORIES}) c USING (acnt_id))
WHERE acnt_id IS NOT NULL AND media_id IS NOT NULL GROUP BY ALL"""

SORTED_POPULARITIES = f"""
SELECT reg_date::DATE AS load_day, {CATEGORY}, list(popularity ORDER BY popularity) AS popularities
FROM (SELECT *, (like_cnt + cmnt_cnt + share_cnt + save_cnt) / views_cnt * 100 AS popularity
      FROM post_insights WHERE views_cnt > 0)
LEFT JOIN ({MAIN_CATEGORIES}) c USING (acnt_id) WHERE popularity IS NOT NULL GROUP BY ALL"""

GROWTH_BY_TIER = f"""
SELECT {WEEK_COLUMNS}, acnt_id, {tier_sql("prev_follower_cnt")} AS influencer_scale_type, follow_growth_rate
FROM ({FOLLOWER_GROWTH_WEEKLY}) WHERE prev_follower_cnt > 0 AND follower_cnt IS NOT NULL"""
