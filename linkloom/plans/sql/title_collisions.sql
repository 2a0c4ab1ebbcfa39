SELECT folded_title, list(DISTINCT title ORDER BY title) AS titles, list(DISTINCT page_id ORDER BY page_id) AS page_ids
FROM folded
GROUP BY folded_title
HAVING count(DISTINCT page_id) > 1
