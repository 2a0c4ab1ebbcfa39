SELECT page_id, title, coalesce(list(target_id ORDER BY target_id) FILTER (target_id IS NOT NULL), []) AS target_ids
FROM articles LEFT JOIN arcs ON source_id = page_id
GROUP BY page_id, title
