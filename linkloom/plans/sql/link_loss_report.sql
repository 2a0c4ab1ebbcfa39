WITH judged AS (
    SELECT *, CASE WHEN pl_from_namespace != 0 THEN 'source_namespace'
                   WHEN pl_namespace != 0 THEN 'target_namespace'
                   WHEN pl_title IN (SELECT title FROM articles) THEN 'direct'
                   WHEN pl_title IN (SELECT title FROM resolved) THEN 'via_redirect'
                   WHEN pl_title IN (SELECT title FROM redirect_pages) THEN 'dead_redirect'
                   ELSE 'no_page' END AS outcome
    FROM wiki_pagelinks
)
SELECT outcome, count(*) AS n_links, count(DISTINCT pl_title) AS n_titles, count(DISTINCT pl_from) AS n_sources
FROM judged
GROUP BY outcome
