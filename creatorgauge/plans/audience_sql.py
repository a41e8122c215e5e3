"""Reference SQL queries for the `audience` jobs."""

from creatorgauge.plans.shared_sql import (
    DAILY_CHANGES,
    WEEK_COLUMNS,
    WEEKLY_PROFILES,
    tier_sql,
    wide_tier_sql,
)

TIER_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT {WEEK_COLUMNS}, '{scheme}' AS scheme, {tier} AS influencer_scale_type, count(*) AS account_cnt,
               count(*) FILTER (acnt_conn_yn = 'Y') AS connected_cnt
        FROM ({WEEKLY_PROFILES}) WHERE follower_cnt IS NOT NULL GROUP BY ALL"""
    for scheme, tier in (
        ("standard", tier_sql("follower_cnt")),
        ("wide", wide_tier_sql("follower_cnt")),
    )
)

TIER_MIGRATION = f"""
SELECT b.iso_year, b.iso_week,
       {tier_sql("a.follower_cnt")} AS from_tier, {tier_sql("b.follower_cnt")} AS to_tier,
       count(*) AS account_cnt, sum(b.follower_cnt - a.follower_cnt)::BIGINT AS follower_change
FROM ({WEEKLY_PROFILES}) a JOIN ({WEEKLY_PROFILES}) b ON a.acnt_id = b.acnt_id AND a.monday + 7 = b.monday
WHERE a.follower_cnt IS NOT NULL AND b.follower_cnt IS NOT NULL GROUP BY ALL"""

FOLLOWER_SPIKES = f"""
SELECT d.*, median(abs(e.follower_change)) AS baseline,
       if(d.follower_change > 0, 'surge', 'purge') AS direction
FROM ({DAILY_CHANGES}) d
JOIN ({DAILY_CHANGES}) e ON e.acnt_id = d.acnt_id AND e.base_ymd BETWEEN d.base_ymd - 7 AND d.base_ymd - 1
GROUP BY d.acnt_id, d.base_ymd, d.prev_follower_cnt, d.follower_change
HAVING count(*) >= 3 AND abs(d.follower_change) >= 20 AND abs(d.follower_change) > 5 * baseline"""

REACTION_KINDS = ("like", "cmnt", "share", "save")
POST_COUNTER_DELTAS = ", ".join(
    f"max({kind}_cnt) - last_value(max({kind}_cnt) IGNORE NULLS) OVER earlier_days AS {kind}_step"
    for kind in REACTION_KINDS
)

DAILY_ENGAGEMENT_GAINS = f"""
SELECT load_day, acnt_id, count(*) AS post_cnt,
       {", ".join(f"coalesce(sum({kind}_step), 0)::BIGINT AS {kind}_gain" for kind in REACTION_KINDS)}
FROM (SELECT load_day, acnt_id, {POST_COUNTER_DELTAS}
      FROM (SELECT *, reg_date::DATE AS load_day FROM post_insights)
      WHERE acnt_id IS NOT NULL AND media_id IS NOT NULL GROUP BY load_day, acnt_id, media_id
      WINDOW earlier_days AS (
          PARTITION BY acnt_id, media_id ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL"""

PROFILE_STATE = "acnt_nm, acnt_conn_yn, influencer_scale_type"

ACCOUNT_PROFILE_HISTORY = f"""
SELECT acnt_id, min(monday) AS valid_from,
       lead(min(monday)) OVER (PARTITION BY acnt_id ORDER BY min(monday)) AS valid_to,
       {PROFILE_STATE}, count(*) AS weeks_seen
FROM (SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY monday)
                - row_number() OVER (PARTITION BY acnt_id, {PROFILE_STATE} ORDER BY monday) AS island
      FROM (SELECT *, {tier_sql("follower_cnt")} AS influencer_scale_type FROM ({WEEKLY_PROFILES})))
GROUP BY acnt_id, {PROFILE_STATE}, island"""
