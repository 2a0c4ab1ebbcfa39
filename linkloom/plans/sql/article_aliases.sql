WITH uses AS (
    SELECT DISTINCT page_id, title AS alias, (SELECT count(*) FROM content_links l WHERE l.title = r.title) AS n
    FROM resolved r
)
SELECT page_id, title, list(alias ORDER BY alias) AS aliases, sum(n)::BIGINT AS n_links,
       count(*) FILTER (n = 0) AS n_unused
FROM uses JOIN articles USING (page_id)
GROUP BY page_id, title
