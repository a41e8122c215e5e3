"""SQL equivalents of the jobs in `campaigns`."""

from creatorgauge.plans.public_metrics_sql import (
    FOLLOWER_GROWTH_WEEKLY,
    LOYALTY_ESTIMATED,
    MEDIAN_FILLED_POSTS,
)
from creatorgauge.plans.shared_sql import (
    WEEK_START,
    POSTED_AT,
    RUN_WEEK_FILTER,
    WEEK_COLUMNS,
    WEEKLY_PROFILES,
    divide_sql,
    all_finite_sql,
    position,
)

ACTIVITY_CALENDAR_DAYS = f"""
SELECT {WEEK_COLUMNS}, acnt_id, count(*) AS post_rows, max(posted_on) - min(posted_on) AS span_days,
       avg(gap) AS avg_upload_interval, {divide_sql("100", "avg(gap)")} AS activity_score,
       span_days / 24 AS nominal_interval
FROM (SELECT *, posted_on - lag(posted_on) OVER (PARTITION BY {WEEK_COLUMNS}, acnt_id ORDER BY posted_on) AS gap
      FROM (SELECT *, ({POSTED_AT})::DATE AS posted_on FROM posts)
      WHERE acnt_id IS NOT NULL AND posted_on IS NOT NULL)
GROUP BY {WEEK_COLUMNS}, acnt_id HAVING count(*) >= 2"""

FOLLOWER_ENGAGEMENT_ESTIMATE = f"""
SELECT {WEEK_COLUMNS}, acnt_id, acnt_nm, like_sum, cmnt_sum,
       {divide_sql("(like_sum + cmnt_sum) / 25 * media_cnt", "follower_cnt")} * 100 AS follower_total_engagement,
       avg_reactions, {divide_sql("avg_reactions", "follower_cnt")} * 100 AS avg_post_efficiency
FROM (SELECT {WEEK_START} + 7 AS monday, acnt_id, sum(like_cnt) AS like_sum,
             coalesce(sum(cmnt_cnt), 0)::BIGINT AS cmnt_sum, avg(like_cnt + cmnt_cnt) AS avg_reactions
      FROM ({MEDIAN_FILLED_POSTS}) GROUP BY ALL)
JOIN ({WEEKLY_PROFILES}) USING (monday, acnt_id)"""

ROW_ORDER = "ORDER BY c.sell_type, c.total_revenue, c.total_order_cnt"

CAMPAIGN_EFFICIENCY_RANKING = f"""
WITH campaigners AS (
    SELECT * FROM ({FOLLOWER_ENGAGEMENT_ESTIMATE})
    JOIN (SELECT acnt_nm,
                 first(c.total_revenue {ROW_ORDER}) FILTER (c.total_revenue IS NOT NULL) AS total_revenue,
                 first(c.total_order_cnt {ROW_ORDER}) FILTER (c.total_order_cnt IS NOT NULL)
                     AS total_order_cnt
          FROM campaign_revenue c GROUP BY acnt_nm) USING (acnt_nm)
    WHERE {RUN_WEEK_FILTER})
SELECT formula, acnt_id, acnt_nm, total_revenue, total_order_cnt, value AS advertisement_efficiency,
       row_number() OVER (PARTITION BY formula ORDER BY round(value, 6) DESC, acnt_id) AS place
FROM (SELECT *, 'by_efficiency' AS formula, {divide_sql("total_order_cnt", "avg_post_efficiency")} AS value
      FROM campaigners
      UNION ALL
      SELECT *, 'by_reactions', {divide_sql("total_order_cnt", "avg_reactions / 25")} * 25 * 100
      FROM campaigners WHERE total_revenue IS NOT NULL
      UNION ALL
      SELECT *, 'by_engagement', {divide_sql("total_order_cnt", "follower_total_engagement")}
      FROM campaigners WHERE total_revenue IS NOT NULL)
WHERE value IS NOT NULL"""

CAMPAIGN_MEASURES = f"""
SELECT * FROM (
    SELECT acnt_id, e.acnt_nm, avg_upload_interval, follow_growth_rate AS trend_score,
           follower_total_engagement, follower_retention_rate, avg_post_efficiency, advertisement_efficiency
    FROM ({FOLLOWER_ENGAGEMENT_ESTIMATE}) e
    JOIN ({ACTIVITY_CALENDAR_DAYS}) USING ({WEEK_COLUMNS}, acnt_id)
    JOIN ({FOLLOWER_GROWTH_WEEKLY}) USING ({WEEK_COLUMNS}, acnt_id)
    JOIN ({LOYALTY_ESTIMATED}) USING ({WEEK_COLUMNS}, acnt_id)
    JOIN ({CAMPAIGN_EFFICIENCY_RANKING}) USING (acnt_id)
    WHERE {RUN_WEEK_FILTER} AND formula = 'by_reactions')
WHERE COLUMNS(*) IS NOT NULL"""

DIRECT_METRICS = (
    "trend_score",
    "follower_total_engagement",
    "follower_retention_rate",
    "avg_post_efficiency",
    "advertisement_efficiency",
)

CAMPAIGN_REPORT = f"""
SELECT acnt_id, acnt_nm, 5 - coalesce({position("avg_upload_interval", "true")} * 5, 0) AS creator_activity,
       {", ".join(f"coalesce({position(name, 'true')} * 5, 0) AS {name}" for name in DIRECT_METRICS)}
FROM ({CAMPAIGN_MEASURES}) WHERE {all_finite_sql(DIRECT_METRICS)}"""
