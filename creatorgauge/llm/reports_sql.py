"""DuckDB queries for the reports that can be expressed in SQL, over the `documents` and `pages` views."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
# Each word's position in a row of `texts`, and the n-gram of up to five words that starts there.
_PHRASES = """
    SELECT number, start, n_words,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
                     lead(word, 4) OVER text) AS phrase
    FROM (SELECT number, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM texts)
    WINDOW text AS (PARTITION BY number ORDER BY start)"""

DOCUMENT_QUALITY = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, source AS host, coalesce(text, '') AS content,
           {_WORDS.format("text")} AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
repeated AS (SELECT * FROM ({_PHRASES}) QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1),
covered AS (SELECT number, count(DISTINCT start + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY ALL),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, host,
           concat_ws(',', IF(n_words < 10, 'short', NULL), IF(5 * n_repeat_words > n_words, 'repetitive', NULL),
                     IF(10 * n_symbols > n_words, 'symbols', NULL)) AS failed_rules
    FROM texts LEFT JOIN covered USING (number)),
hosts AS (
    SELECT host, count(*) AS n, count_if(failed_rules <> '') AS failed FROM measured WHERE host NOTNULL GROUP BY ALL),
moments AS (SELECT avg(failed / n) AS mean, var_pop(failed / n) AS spread, avg(1 / n) AS noise FROM hosts),
prior AS (
    SELECT mean, (spread / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
           greatest(1 / greatest(correlation, 1 / 1001) - 1, 2) AS strength
    FROM moments),
rates AS (SELECT host, round((failed + mean * strength) / (n + strength), 9) AS rate FROM hosts, prior)
SELECT measured.* EXCLUDE (host, failed_rules), failed_rules = '' AND coalesce(rate, 0) <= 0.5 AS kept,
       failed_rules, host, rate AS host_failure_rate
FROM measured LEFT JOIN rates USING (host)"""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, doc_id AS number, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT number AS doc_id, phrase AS shingle FROM ({_PHRASES}) WHERE start <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL)
              AS refers_to
    FROM payloads)
SELECT * EXCLUDE (refers_to), IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to FROM linked"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)"""
