SELECT 'shared_title' AS problem, page_id, 1::BIGINT AS n_rows FROM wiki_page
QUALIFY count(*) OVER (PARTITION BY page_namespace, page_title) > 1
UNION ALL
SELECT 'null_flag', page_id, 1 FROM wiki_page WHERE page_is_redirect IS NULL
UNION ALL
SELECT 'no_redirect_row', page_id, 1
FROM wiki_page ANTI JOIN wiki_redirect ON rd_from = page_id WHERE page_is_redirect = 1
UNION ALL
SELECT 'stray_redirect_row', rd_from, 1
FROM wiki_redirect ANTI JOIN wiki_page ON rd_from = page_id AND page_is_redirect = 1
UNION ALL
SELECT 'unknown_source', pl_from, count(*) FROM wiki_pagelinks ANTI JOIN wiki_page ON page_id = pl_from GROUP BY pl_from
UNION ALL
SELECT 'stale_namespace', pl_from, count(*) FROM wiki_pagelinks JOIN wiki_page ON page_id = pl_from
WHERE page_namespace != pl_from_namespace GROUP BY pl_from
UNION ALL
SELECT 'repeated_link', pl_from, count(*) - count(DISTINCT (pl_namespace, pl_title)) AS surplus FROM wiki_pagelinks
GROUP BY pl_from HAVING surplus > 0
