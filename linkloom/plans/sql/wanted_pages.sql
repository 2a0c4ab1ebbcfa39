SELECT title, count(DISTINCT source_id) AS n_sources, min(source_id) AS first_source_id,
       rank() OVER (ORDER BY count(DISTINCT source_id) DESC) AS rank
FROM content_links
WHERE title NOT IN (SELECT page_title FROM wiki_page WHERE page_namespace = 0)
GROUP BY title
