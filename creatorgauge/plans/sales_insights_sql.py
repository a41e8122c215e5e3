"""Reference SQL for the `sales_insights` jobs."""

from creatorgauge.metrics.raw_scores import INSIGHT_METRICS
from creatorgauge.plans.membership_sql import HANDLE
from creatorgauge.plans.publishing_sql import PUBLISHED_SCORES
from creatorgauge.plans.shared_sql import POSTED_AT

POST_SALES_ATTRIBUTION = f"""
WITH reports AS (
    SELECT * FROM seller_stats
    WHERE COLUMNS(['member_uid', 'storeid', 'regdate', 'total_order', 'match_total_price']) IS NOT NULL
    QUALIFY uid = max(uid) OVER (PARTITION BY member_uid, storeid, regdate)),
gains AS (
    SELECT uid, member_uid, regdate, total_order - lag(total_order) OVER store AS orders,
           match_total_price - lag(match_total_price) OVER store AS revenue
    FROM reports WINDOW store AS (PARTITION BY member_uid, storeid ORDER BY regdate) QUALIFY orders IS NOT NULL),
owners AS (
    SELECT uid AS member_uid, coalesce(nullif(ig_user_id, ''), (
        SELECT first(acnt_id ORDER BY iso_year DESC, iso_week DESC, acnt_id) FROM accounts
        WHERE acnt_nm = handle AND handle <> '' AND acnt_id IS NOT NULL)) AS account
    FROM (SELECT *, {HANDLE} AS handle FROM members)),
dated AS (
    SELECT acnt_id, media_id, min(posted) AS posted
    FROM (SELECT acnt_id, media_id, reg_dt AS posted FROM post_insights
          UNION ALL SELECT acnt_id, media_id, {POSTED_AT} FROM posts)
    WHERE acnt_id <> '' AND media_id <> '' GROUP BY ALL),
credited AS (
    SELECT * FROM gains LEFT JOIN owners USING (member_uid) LEFT JOIN dated ON acnt_id = account AND posted <= regdate
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY posted DESC, media_id DESC) = 1)
SELECT member_uid, account AS acnt_id, coalesce(media_id, '') AS media_id, count(*) AS report_cnt,
       sum(orders)::BIGINT AS order_gain, sum(revenue)::BIGINT AS revenue_gain
FROM credited GROUP BY 1, 2, 3"""

SCORE_SALES_VALIDATION = f"""
WITH pairs AS (
    SELECT population, unnest([influencer_scale_type, 'all']) AS tier, metric, round(score, 9) AS score, orders
    FROM (UNPIVOT ({PUBLISHED_SCORES}) ON {", ".join(INSIGHT_METRICS)} INTO NAME metric VALUE score)
    JOIN (SELECT acnt_nm, avg(total_order_cnt) AS orders FROM campaign_revenue
          WHERE total_order_cnt >= 0 GROUP BY ALL) USING (acnt_nm)),
ranked AS (
    SELECT population, tier, metric, (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank,
           (rank() OVER by_orders + count(*) OVER by_orders) / 2 AS orders_rank
    FROM pairs
    WINDOW by_score AS (PARTITION BY population, tier, metric ORDER BY score),
           by_orders AS (PARTITION BY population, tier, metric ORDER BY orders))
SELECT population, tier AS influencer_scale_type, metric, count(*) AS pair_cnt,
       round(nullif(corr(score_rank, orders_rank), 'nan'), 12) AS rank_correlation
FROM ranked GROUP BY ALL"""
