WITH direct AS (
    SELECT * FROM wiki_page WHERE page_is_redirect IS DISTINCT FROM 1
), given AS (
    SELECT page_namespace, page_title, page_id FROM direct
    UNION ALL
    SELECT p.page_namespace, p.page_title, d.page_id
    FROM wiki_page p
    JOIN wiki_redirect ON rd_from = p.page_id
    JOIN direct d ON d.page_namespace = rd_namespace AND d.page_title = rd_title
    WHERE p.page_is_redirect = 1
), names AS (
    SELECT page_namespace AS pl_namespace, page_title AS pl_title, min(page_id) AS target_id FROM given GROUP BY ALL
)
SELECT target_id, page_namespace AS target_namespace, pl_from AS source_id, pl_from_namespace AS source_namespace
FROM wiki_pagelinks JOIN names USING (pl_namespace, pl_title) JOIN wiki_page ON page_id = target_id
