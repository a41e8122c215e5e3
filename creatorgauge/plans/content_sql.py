"""SQL equivalents of the jobs in `content`."""

from string import ascii_lowercase, ascii_uppercase

from creatorgauge.plans.shared_sql import MAIN_CATEGORIES

_HASHTAG_PATTERN = r"#([\p{L}\p{M}\p{Nd}_]+)"

HASHTAG_PERFORMANCE = f"""
WITH captions AS (
    SELECT * FROM (SELECT acnt_id, media_id, media_cn FROM posts
                   UNION SELECT acnt_id, media_id, media_cn FROM post_insights)
    WHERE acnt_id IS NOT NULL AND media_id IS NOT NULL),
tags AS (
    SELECT DISTINCT acnt_id, media_id, translate(typed, '{ascii_uppercase}', '{ascii_lowercase}') AS hashtag
    FROM (SELECT *, unnest(regexp_extract_all(media_cn, '{_HASHTAG_PATTERN}', 1)) AS typed FROM captions)),
likes AS (
    SELECT media_id, max(like_cnt)::DOUBLE AS likes
    FROM (SELECT media_id, like_cnt FROM post_counters UNION ALL SELECT media_id, like_cnt FROM post_insights)
    WHERE like_cnt >= 0 GROUP BY ALL),
lifts AS (
    SELECT acnt_id, media_id, likes, median(likes) OVER (PARTITION BY acnt_id) AS usual
    FROM (SELECT DISTINCT acnt_id, media_id FROM captions) JOIN likes USING (media_id)),
per_account AS (
    SELECT acnt_id, hashtag, count(*) AS posts, avg(likes / usual) AS lift
    FROM lifts JOIN tags USING (acnt_id, media_id) WHERE usual > 0 GROUP BY ALL)
SELECT coalesce(c.main_category, 'unlabelled') AS main_category, hashtag, sum(posts)::BIGINT AS post_cnt,
       count(*) AS account_cnt, avg(lift) AS like_lift
FROM per_account LEFT JOIN ({MAIN_CATEGORIES}) c USING (acnt_id) GROUP BY ALL"""

POST_COUNTER_PROJECTION = """
WITH aged AS (
    SELECT *, (reg_date::DATE - (min(reg_dt) OVER (PARTITION BY acnt_id, media_id))::DATE)::INTEGER AS age
    FROM post_insights WHERE acnt_id IS NOT NULL AND media_id IS NOT NULL),
readings AS (
    SELECT acnt_id, media_id, counter, age, max(reading) AS reading
    FROM aged UNPIVOT (reading FOR counter IN (like_cnt, cmnt_cnt, share_cnt, save_cnt, views_cnt, reach_cnt))
    WHERE age >= 0 GROUP BY ALL),
factors AS (
    SELECT counter, earlier.age, sum(later.reading) / sum(earlier.reading) AS factor
    FROM readings earlier JOIN readings later USING (acnt_id, media_id, counter)
    WHERE later.age = earlier.age + 1 AND earlier.reading > 0 AND later.reading > 0 GROUP BY ALL),
latest AS (
    SELECT acnt_id, media_id, counter, max(age) AS age_days, arg_max(reading, age) AS latest_value
    FROM readings GROUP BY ALL)
SELECT *, latest_value * coalesce(
    (SELECT product(factor) FROM factors f WHERE f.counter = latest.counter AND f.age BETWEEN age_days AND 59), 1
) AS projected_value FROM latest"""
