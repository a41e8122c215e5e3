"""Reference SQL for the `publishing` jobs."""

from creatorgauge.plans.scoring_sql import (
    DAILY_CONNECTED_SCORES,
    SCORE_CONNECTED_ACCOUNTS,
    SCORE_UNCONNECTED_ACCOUNTS,
    WEEKLY_UNCONNECTED_SCORES,
)

PUBLISHED_SCORES = f"""
SELECT DATE '2025-01-01' AS as_of, 'connected' AS population, * FROM ({SCORE_CONNECTED_ACCOUNTS})
UNION ALL BY NAME
SELECT DATE '2025-01-01' AS as_of, 'unconnected' AS population, * FROM ({SCORE_UNCONNECTED_ACCOUNTS})"""

SCORE_HISTORY_BACKFILL = WEEKLY_UNCONNECTED_SCORES

CURRENT_SCORES_UPSERT = f"""
SELECT * EXCLUDE (load_day), load_day, min(load_day) OVER (PARTITION BY acnt_id) AS first_load_day
FROM ({DAILY_CONNECTED_SCORES})
QUALIFY row_number() OVER (PARTITION BY acnt_id ORDER BY load_day DESC, acnt_nm) = 1"""
