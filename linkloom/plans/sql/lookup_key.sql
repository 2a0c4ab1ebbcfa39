SELECT title, min(page_id) AS page_id, coalesce(min(position), -1) AS position
FROM (VALUES ('Ostrevane'), ('ostrevane'), ('NULL')) asked (title) LEFT JOIN numbered USING (title)
GROUP BY title
