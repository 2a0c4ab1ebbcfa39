WITH states AS (
    SELECT *, CASE WHEN present THEN (page_namespace, page_title, is_redirect) END AS state FROM page_timeline
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY page_id ORDER BY since NULLS FIRST)
), periods AS (
    SELECT *, lead(since) OVER (PARTITION BY page_id ORDER BY since NULLS FIRST) AS valid_to FROM turns
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY since NULLS FIRST) AS version,
       page_namespace, page_title, is_redirect, since AS valid_from, valid_to
FROM periods
WHERE present
