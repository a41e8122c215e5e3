"""SQL equivalents of the jobs in `ingestion`."""

from creatorgauge.plans.scoring_sql import WEEKLY_KEYS_AND_ORDER
from creatorgauge.plans.shared_sql import (
    WEEK_START,
    POSTED_AT,
    WEEK_COLUMNS,
    WEEKLY_PROFILES,
)

WEEKLY_ROWS = f"""
SELECT 'accounts' AS table_name, feed, {WEEK_COLUMNS}, acnt_id AS key FROM accounts
UNION ALL SELECT 'profile_snapshots', feed, {WEEK_COLUMNS}, acnt_id FROM profile_snapshots
UNION ALL SELECT 'posts', feed, {WEEK_COLUMNS}, media_id FROM posts
UNION ALL SELECT 'post_counters', feed, {WEEK_COLUMNS}, media_id FROM post_counters"""

DAILY_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, reg_date::DATE AS load_day, acnt_id, reg_date FROM {table}"
    for table in (
        "post_insights",
        "profile_insights",
        "profile_snapshots",
        "follow_events",
    )
)

WEEKLY_SNAPSHOT_PAIR_LOAD = f"""
SELECT table_name, if(age = 1, 'current_week', 'prev_week') AS role, {WEEK_COLUMNS}, row_cnt, key_cnt
FROM (SELECT table_name, {WEEK_COLUMNS}, count(*) AS row_cnt, count(DISTINCT key) AS key_cnt,
             row_number() OVER (PARTITION BY table_name ORDER BY iso_year DESC, iso_week DESC) AS age,
             count(*) OVER (PARTITION BY table_name) AS weeks
      FROM ({WEEKLY_ROWS}) WHERE feed = 'own' AND {WEEK_START} BETWEEN DATE '2024-12-16' AND DATE '2025-01-06'
      GROUP BY table_name, {WEEK_COLUMNS})
WHERE age <= 2 AND weeks >= 2"""

DAILY_FOLDER_PAIR_LOAD = f"""
SELECT table_name, if(load_day = DATE '2024-12-24', 'earlier', 'later') AS role, load_day,
       count(*) AS row_cnt, count(DISTINCT acnt_id) AS account_cnt,
       count(DISTINCT acnt_id) FILTER (account_days = 2) AS paired_account_cnt
FROM (SELECT *, count(DISTINCT load_day) OVER (PARTITION BY table_name) AS table_days,
             count(DISTINCT load_day) OVER (PARTITION BY table_name, acnt_id) AS account_days
      FROM ({DAILY_ROWS}) WHERE load_day IN (DATE '2024-12-24', DATE '2024-12-25'))
WHERE table_days = 2 GROUP BY ALL"""

DEDUPE_WEEKLY_SNAPSHOTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {WEEK_COLUMNS}, sum(copies)::BIGINT AS rows_in, count(*) AS rows_kept,
               count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (forms > 1) AS conflicting_keys
        FROM (SELECT {WEEK_COLUMNS}, count(*) AS copies, count(DISTINCT row({order})) AS forms FROM {table}
              WHERE iso_year IS NOT NULL AND iso_week IS NOT NULL GROUP BY {WEEK_COLUMNS}, {key})
        GROUP BY ALL"""
    for table, (key, order) in WEEKLY_KEYS_AND_ORDER.items()
)

VALIDATE_POSTS = f"""
SELECT feed, {WEEK_COLUMNS}, status, count(*) AS row_cnt, min(posted_at) FILTER (status = 'ok') AS first_posted,
       max(posted_at) FILTER (status = 'ok') AS last_posted
FROM (SELECT *, {POSTED_AT} AS posted_at,
             CASE WHEN acnt_id IS NULL OR acnt_id = '' THEN 'no_account'
                  WHEN media_id IS NULL OR media_id = '' THEN 'no_media_id'
                  WHEN reg_dt IS NULL OR reg_dt IN ('', 'NaT') THEN 'no_time'
                  WHEN posted_at IS NULL THEN 'bad_time' ELSE 'ok' END AS status
      FROM posts)
GROUP BY ALL"""

MERGED_POSTS_CSV_ROUNDTRIP = f"""
SELECT {WEEK_COLUMNS}, acnt_id, acnt_nm, follower_cnt, media_id, media_cn, reg_dt
FROM ({WEEKLY_PROFILES}) LEFT JOIN posts USING ({WEEK_COLUMNS}, acnt_id)"""
