"""SQL equivalents of the `followers` streaming tables once all input has been processed."""

from creatorgauge.plans.shared_sql import (
    DAILY_FOLLOWERS,
    CURRENT_FOLLOW_COUNTS,
    tier_sql,
)

STREAM_WEEKLY_FOLLOW_TOTALS = f"""
SELECT acnt_id, date_trunc('week', base_ymd)::DATE AS week_start, sum(gained)::BIGINT AS new_follower,
       sum(lost)::BIGINT AS unfollowed, sum(gained - lost)::BIGINT AS net_gain,
       count(DISTINCT base_ymd) AS day_cnt
FROM ({CURRENT_FOLLOW_COUNTS}) GROUP BY ALL"""

STREAM_UNFOLLOW_ALERTS = """
SELECT DISTINCT acnt_id, base_ymd, follow_unfollow_cnt AS unfollowed, follower_cnt,
       follow_unfollow_cnt / follower_cnt * 100 AS unfollow_rate
FROM follow_events e JOIN profile_snapshots s USING (acnt_id, base_ymd)
WHERE follow_type_nm = 'NON_FOLLOWER' AND follower_cnt > 0 AND 100 * follow_unfollow_cnt >= follower_cnt
  AND s.reg_date BETWEEN e.reg_date - INTERVAL 48 HOURS AND e.reg_date + INTERVAL 48 HOURS"""

STREAM_TIER_CHANGES = f"""
SELECT acnt_id, base_ymd, lag(base_ymd) OVER in_order AS prev_base_ymd,
       lag(to_tier) OVER in_order AS from_tier, to_tier, follower_cnt
FROM (SELECT *, {tier_sql("follower_cnt")} AS to_tier FROM ({DAILY_FOLLOWERS}))
WINDOW in_order AS (PARTITION BY acnt_id ORDER BY base_ymd) QUALIFY from_tier <> to_tier"""
