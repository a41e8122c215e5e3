"""SQL equivalents of the jobs in `networks`."""

CREATOR_IDENTITY_CLUSTERS = """
WITH RECURSIVE
named AS (SELECT DISTINCT acnt_id, acnt_nm FROM accounts WHERE acnt_id <> ''),
links AS (
    SELECT 'a' || acnt_id AS one, 'h' || acnt_nm AS other FROM named WHERE acnt_nm <> ''
    UNION SELECT 'm' || uid, 'a' || acnt_id FROM members JOIN named ON ig_user_id = acnt_id
    UNION SELECT 'm' || uid, 'h' || acnt_nm FROM members JOIN named ON add1 = acnt_nm AND acnt_nm <> ''),
edges AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reached AS (
    SELECT acnt_id, 'a' || acnt_id AS node FROM named
    UNION SELECT acnt_id, other FROM reached JOIN edges ON one = node)
SELECT acnt_id, min(node[2:]) FILTER (node[1] = 'a') AS cluster_id,
       count(*) FILTER (node[1] = 'a') AS account_cnt, count(*) FILTER (node[1] = 'h') AS handle_cnt,
       count(*) FILTER (node[1] = 'm') AS member_cnt
FROM reached GROUP BY acnt_id"""

MENTION_INFLUENCE_RANK = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT acnt_id FROM accounts WHERE acnt_id IS NOT NULL),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY sender) AS degree FROM (
        SELECT DISTINCT p.acnt_id AS sender, a.acnt_id AS receiver
        FROM (SELECT acnt_id, unnest(regexp_extract_all(media_cn, '@([A-Za-z0-9._]+)', 1)) AS handle
              FROM posts SEMI JOIN nodes USING (acnt_id)) p
        JOIN accounts a ON a.acnt_nm = handle AND a.acnt_id <> p.acnt_id)),
ranks AS (
    SELECT 0 AS step, acnt_id, 1::DOUBLE AS value FROM nodes
    UNION ALL
    SELECT step + 1, acnt_id,
           0.15 + 0.85 * (coalesce(received, 0)
                          + avg(if(acnt_id IN (SELECT sender FROM edges), 0, value)) OVER ())
    FROM ranks LEFT JOIN (
        SELECT receiver AS acnt_id, sum(value / degree) AS received
        FROM ranks JOIN edges ON sender = ranks.acnt_id GROUP BY receiver) USING (acnt_id)
    WHERE step < 20)
SELECT acnt_id, (SELECT count(*) FROM edges WHERE receiver = acnt_id) AS mentioned_by, value AS influence
FROM ranks WHERE step = 20"""
