"""SQL equivalents of the jobs in `cohorts`."""

from creatorgauge.plans.insight_metrics_sql import (
    CLEAN_POSTS_CONNECTED,
    RAW_SCORES_CONNECTED,
)
from creatorgauge.plans.public_metrics_sql import (
    POST_EFFICIENCY_UNCONNECTED,
    RAW_SCORES_UNCONNECTED,
)
from creatorgauge.plans.scoring_sql import (
    COHORT_COLUMNS,
    CONNECTED_CANDIDATES,
    BASE_METRICS,
    HANDLE_INTERESTS,
    IS_LINKED,
    SCORE_CONNECTED_WIDE_TIERS,
    CONNECTED_METRICS,
    UNCONNECTED_CANDIDATES,
    WEEKLY_UNCONNECTED_SCORES,
    filter_run_day,
    filter_run_week,
)
from creatorgauge.plans.shared_sql import (
    MAIN_CATEGORIES,
    RUN_WEEK_FILTER,
    WEEK_COLUMNS,
    PREVIOUS_WEEK_FILTER,
    WEEKLY_PROFILES,
    all_finite_sql,
    restrict_to_feeds,
    scale_scores_sql,
    position,
    tier_sql,
)

WEEKLY_COHORT_KEYS = f"{WEEK_COLUMNS}, {COHORT_COLUMNS}"

SCORED_VALUES = " UNION ALL ".join(
    f"""SELECT '{population}' AS population, acnt_id, acnt_nm, {COHORT_COLUMNS}, metric, value
        FROM ({candidates}) UNPIVOT (value FOR metric IN ({", ".join(metrics)}))"""
    for population, candidates, metrics in (
        ("unconnected", filter_run_week(UNCONNECTED_CANDIDATES), BASE_METRICS),
        ("connected", filter_run_day(CONNECTED_CANDIDATES), CONNECTED_METRICS),
    )
)
METRIC_COHORT_KEYS = f"population, {COHORT_COLUMNS}, metric"

COHORT_BOUNDS = f"""
SELECT {METRIC_COHORT_KEYS}, count(*) AS cohort_size, min(value) AS min_value, max(value) AS max_value
FROM ({SCORED_VALUES}) GROUP BY ALL"""

SCORE_BREAKDOWN = f"""
SELECT *, coalesce(1 + 4 * {position("value", METRIC_COHORT_KEYS)}, 3) AS score,
       count(*) OVER peers AS cohort_size, min(value) OVER peers AS min_value,
       max(value) OVER peers AS max_value
FROM ({SCORED_VALUES}) WINDOW peers AS (PARTITION BY {METRIC_COHORT_KEYS})"""

COHORT_RANGE_SETTERS = f"""
WITH sized AS (
    SELECT *, count(*) OVER peers AS account_cnt, max(value) OVER peers - min(value) OVER peers AS width
    FROM (SELECT DISTINCT ON ({METRIC_COHORT_KEYS}, acnt_id) * FROM ({SCORED_VALUES}) ORDER BY acnt_nm)
    WINDOW peers AS (PARTITION BY {METRIC_COHORT_KEYS}))
SELECT {METRIC_COHORT_KEYS}, side, acnt_id, acnt_nm, value, lead(value) OVER inward AS next_value, account_cnt,
       abs(value - lead(value) OVER inward) / width AS range_share
FROM (SELECT *, unnest(['bottom', 'top']) AS side FROM sized)
WHERE account_cnt >= 3 AND round(width, 9) > 0
WINDOW inward AS (PARTITION BY {METRIC_COHORT_KEYS}, side
                  ORDER BY round(value, 9) * if(side = 'top', -1, 1), acnt_id)
QUALIFY row_number() OVER inward = 1"""

UNCONNECTED_EXCLUSION_REASONS = restrict_to_feeds(f"""
SELECT acnt_id,
       CASE WHEN acnt_conn_yn IS DISTINCT FROM 'N' THEN 'flag_not_n'
            WHEN media_cnt = 0 THEN 'zero_media'
            WHEN acnt_id NOT IN (SELECT acnt_id FROM posts WHERE {RUN_WEEK_FILTER} AND acnt_id IS NOT NULL)
                THEN 'no_posts'
            WHEN acnt_id NOT IN (SELECT acnt_id FROM ({filter_run_week(POST_EFFICIENCY_UNCONNECTED)}))
                THEN 'low_likes'
            WHEN r.acnt_nm IS NULL THEN 'incomplete'
            WHEN r.acnt_nm NOT IN (SELECT acnt_nm FROM ({HANDLE_INTERESTS}) WHERE acnt_nm IS NOT NULL)
                THEN 'not_member'
            WHEN {IS_LINKED} THEN 'connected_member'
            WHEN main_category IS NULL THEN 'no_category'
            WHEN NOT ({all_finite_sql(BASE_METRICS)}) THEN 'infinite_metric'
            ELSE 'scored' END AS outcome
FROM (SELECT * FROM ({WEEKLY_PROFILES}) WHERE {PREVIOUS_WEEK_FILTER})
LEFT JOIN ({filter_run_week(RAW_SCORES_UNCONNECTED)}) r USING (acnt_id)
LEFT JOIN ({MAIN_CATEGORIES}) USING (acnt_id)""")

COMPARED_COLUMNS = ("influencer_scale_type", *BASE_METRICS)

SCORE_RUN_COMPARISON = f"""
WITH scores AS ({WEEKLY_UNCONNECTED_SCORES})
SELECT acnt_id,
       CASE WHEN a.acnt_id IS NULL THEN 'entered' WHEN b.acnt_id IS NULL THEN 'left'
            WHEN a.influencer_scale_type <> b.influencer_scale_type THEN 'changed_tier'
            ELSE 'stayed' END AS status,
       {", ".join(f"b.{name}" for name in COMPARED_COLUMNS)},
       {", ".join(f"a.{name} AS prev_{name}" for name in COMPARED_COLUMNS)}
FROM (SELECT * FROM scores WHERE {PREVIOUS_WEEK_FILTER}) a
FULL JOIN (SELECT * FROM scores WHERE {RUN_WEEK_FILTER}) b USING (acnt_id)"""

TIER_ENGAGEMENT = f"""
SELECT influencer_scale_type, count(DISTINCT acnt_id) AS account_cnt, count(*) AS post_rows,
       avg(like_cnt) AS avg_like_cnt, avg(share_cnt) AS avg_share_cnt,
       avg(save_cnt) AS avg_save_cnt, avg(views_cnt) AS avg_views_cnt
FROM ({SCORE_CONNECTED_WIDE_TIERS}) JOIN ({filter_run_day(CLEAN_POSTS_CONNECTED)}) USING (acnt_id) GROUP BY ALL"""

ZERO_TO_FIVE_SCORES = ", ".join(
    f"if({name} IS NULL, NULL, coalesce({position(name, WEEKLY_COHORT_KEYS)} * 5, 3)) AS {name}"
    for name in BASE_METRICS[1:]
)

SCORES_LOG_REVERSED = f"""
SELECT {WEEK_COLUMNS}, acnt_id, {COHORT_COLUMNS},
       coalesce(5 - {position("activity_score", WEEKLY_COHORT_KEYS)} * 5, 3) AS activity_score, {ZERO_TO_FIVE_SCORES}
FROM (SELECT * REPLACE (
          ln(1 + if(follow_growth_rate > -1, follow_growth_rate, NULL)) AS follow_growth_rate,
          ln(1 + if(avg_post_efficiency > -1, avg_post_efficiency, NULL)) AS avg_post_efficiency)
      FROM ({RAW_SCORES_UNCONNECTED}) JOIN ({MAIN_CATEGORIES}) USING (acnt_id) WHERE {all_finite_sql(BASE_METRICS)})"""

SCORES_BY_TIER = f"""
SELECT load_day, acnt_id, acnt_nm, influencer_scale_type,
       {scale_scores_sql(CONNECTED_METRICS, "load_day, influencer_scale_type", tie=1)}
FROM ({RAW_SCORES_CONNECTED}) WHERE {all_finite_sql(CONNECTED_METRICS)}"""

SCORES_BY_INTEREST = f"""
SELECT {WEEK_COLUMNS}, acnt_id, interest AS main_interest_category, influencer_scale_type,
       {scale_scores_sql(BASE_METRICS, f"{WEEK_COLUMNS}, interest, influencer_scale_type")}
FROM (SELECT *, coalesce(main_interest_category, '뷰티') AS interest
      FROM ({RAW_SCORES_UNCONNECTED}) LEFT JOIN ({HANDLE_INTERESTS}) USING (acnt_nm))
WHERE {all_finite_sql(BASE_METRICS)}"""

EFFICIENCY_BY_COHORT = f"""
SELECT {WEEK_COLUMNS}, main_category, {tier_sql("follower_cnt")} AS influencer_scale_type,
       acnt_id, acnt_nm, avg_post_efficiency
FROM ({POST_EFFICIENCY_UNCONNECTED}) JOIN ({MAIN_CATEGORIES}) USING (acnt_id)
WHERE isfinite(avg_post_efficiency)"""

COHORT_LEADERBOARD = f"""
SELECT {WEEKLY_COHORT_KEYS},
       (row_number() OVER (cohort ORDER BY round(avg_post_efficiency, 9) DESC, acnt_id))::INT AS place,
       acnt_id, acnt_nm, avg_post_efficiency, count(*) OVER cohort AS cohort_size
FROM ({EFFICIENCY_BY_COHORT}) WINDOW cohort AS (PARTITION BY {WEEKLY_COHORT_KEYS}) QUALIFY place <= 10"""

OUTLIER_TRIMMED_BOUNDS = f"""
WITH RECURSIVE passes AS (
    SELECT {WEEKLY_COHORT_KEYS}, list(avg_post_efficiency) AS kept FROM ({EFFICIENCY_BY_COHORT}) GROUP BY ALL
    UNION ALL
    SELECT {WEEKLY_COHORT_KEYS}, list_filter(kept, lambda x: abs(x - centre) <= reach) AS fewer
    FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_pop(kept) + 0.000001 AS reach FROM passes)
    WHERE len(fewer) < len(kept))
SELECT {WEEKLY_COHORT_KEYS}, max(len(kept)) AS cohort_size, min(len(kept)) AS kept_cnt,
       max(list_min(kept)) AS min_value, min(list_max(kept)) AS max_value
FROM passes GROUP BY ALL"""
