"""SQL equivalents of the jobs in `membership`."""

from creatorgauge.plans import shared_sql

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
HANDLE = f"""
coalesce(nullif(regexp_extract(add1, 'gram[.]example/([^/]+)', 1), ''),
         regexp_replace(add1, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"""

DECLARED_INTERESTS = """
SELECT *, (SELECT min(interestcategory) FROM sellers s WHERE s.user_id = m.user_id) AS declared
FROM members m"""

MEMBER_INTERESTS = f"""
SELECT uid, ig_user_id, coalesce(ig_user_id <> '', false) AS connected, {HANDLE} AS handle,
       listed.replace('BABY/KIDS', '베이비/키즈').replace('BEAUTY', '뷰티').replace('FASHION', '패션')
             .replace('FOOD', '푸드').replace('HEALTHY', '헬시').replace('HOME/LIVING', '홈/리빙')
             .replace('SERVICE', '서비스').replace('SPORT', '스포츠').replace('TEST 카테고리.. TEST', '뷰티')
           AS interestcategory,
       split_part(interestcategory, '@', 1) AS main_interest_category
FROM (SELECT *, if(regexp_full_match(coalesce(declared, ''), '{WHITE_SPACE}*'), '뷰티', declared) AS listed
      FROM ({DECLARED_INTERESTS}))
WHERE ig_user_id <> '' OR add1 <> ''"""

FIRST_MEMBER_PER_HANDLE = shared_sql.first_row_per_key_sql("members", "add1", "uid")
MEMBER_COLUMNS = """
coalesce(m.uid, 0) AS member_uid, if(m.uid IS NULL, 'None', m.user_id) AS user_id,
if(m.uid IS NULL, 'n', m.add1_connected) AS is_connected"""

MEMBER_LOOKUP = f"""
SELECT acnt_nm, {MEMBER_COLUMNS},
       (SELECT count(*) FROM members WHERE add1 = acnt_nm) AS match_cnt,
       (SELECT min(uid) FROM members WHERE {HANDLE} = acnt_nm) AS cleaned_member_uid
FROM (SELECT DISTINCT acnt_nm FROM accounts WHERE acnt_nm IS NOT NULL)
LEFT JOIN ({FIRST_MEMBER_PER_HANDLE}) m ON m.add1 = acnt_nm"""

MEMBER_HANDLE_REPAIRS = f"""
WITH named AS (SELECT * FROM accounts WHERE acnt_id <> '' AND acnt_nm <> ''),
typed AS (
    SELECT uid, ig_user_id, as_typed, ({HANDLE}).regexp_replace('^@', '').split_part('?', 1).split_part('#', 1)
               .regexp_replace('^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS handle
    FROM (SELECT uid, ig_user_id, add1 AS as_typed, lower(add1) AS add1 FROM members)),
owned AS (
    SELECT uid, as_typed, handle, count(DISTINCT acnt_id) AS owners,
           if(count(DISTINCT acnt_id) = 1, any_value(acnt_id), NULL) AS sole_owner,
           if(ig_user_id IN (SELECT acnt_id FROM named), ig_user_id, NULL) AS linked
    FROM typed LEFT JOIN named ON lower(acnt_nm) = handle GROUP BY uid, ig_user_id, as_typed, handle),
latest AS (
    SELECT acnt_id, acnt_nm,
           EXISTS (FROM category_labels l WHERE l.acnt_id = a.acnt_id)
           AND NOT EXISTS (FROM category_labels l WHERE l.acnt_id = a.acnt_id AND l.acnt_nm = a.acnt_nm) AS relabel
    FROM ({shared_sql.first_row_per_key_sql("named", "acnt_id", "iso_year DESC, iso_week DESC, acnt_nm DESC")}) a)
SELECT uid AS member_uid, as_typed AS add1,
       CASE WHEN acnt_id IS NULL THEN if(owners = 0, 'untracked', 'shared')
            WHEN handle IS NULL OR handle = '' THEN 'missing' WHEN as_typed = acnt_nm THEN 'stale_label'
            WHEN lower(acnt_nm) = handle THEN 'formatting' WHEN sole_owner = acnt_id THEN 'renamed'
            ELSE 'other_handle' END AS problem,
       acnt_id, acnt_nm AS suggested_handle, relabel
FROM owned LEFT JOIN latest ON acnt_id = coalesce(linked, sole_owner)
WHERE (handle <> '' OR linked IS NOT NULL) AND (as_typed IS DISTINCT FROM acnt_nm OR relabel)"""

LATEST_SALES = shared_sql.LATEST_SALES

INTEREST_CATEGORY_AGREEMENT = f"""
SELECT main_category, interest, count(DISTINCT uid) AS member_cnt,
       count(DISTINCT uid) FILTER (interest = main_interest_category) AS primary_cnt
FROM (SELECT uid, main_interest_category, unnest(string_split(interestcategory, '@')) AS interest,
             if(connected, (SELECT min(l.main_category) FROM category_labels l WHERE acnt_id = ig_user_id),
                           (SELECT min(l.main_category) FROM category_labels l WHERE acnt_nm = handle)
             ) AS main_category
      FROM ({MEMBER_INTERESTS}))
WHERE main_category IS NOT NULL AND interest <> '' GROUP BY ALL"""

ORDERS_PER_FOLLOWER_ASOF = """
SELECT s.uid AS stat_uid, ig_user_id AS acnt_id, regdate, total_order, base_ymd, follower_cnt,
       total_order / nullif(follower_cnt, 0) * 1000 AS orders_per_1000
FROM seller_stats s JOIN members m ON m.uid = s.member_uid
LEFT JOIN profile_snapshots p
    ON p.acnt_id = ig_user_id AND follower_cnt IS NOT NULL AND base_ymd <= regdate::DATE
WHERE regdate IS NOT NULL AND ig_user_id <> ''
QUALIFY row_number() OVER (PARTITION BY s.uid ORDER BY base_ymd DESC, follower_cnt) = 1"""
