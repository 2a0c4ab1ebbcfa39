WITH RECURSIVE hop AS (
    SELECT p.page_id,
           (SELECT min(a.page_id) FROM articles a WHERE a.title = rd_title) AS article_id,
           (SELECT min(n.page_id) FROM redirect_pages n WHERE n.title = rd_title) AS next_id
    FROM redirect_pages p LEFT JOIN wiki_redirect ON rd_from = p.page_id AND rd_namespace = 0
), walk AS (
    SELECT page_id, article_id, next_id, [page_id] AS visited FROM hop
    UNION ALL
    SELECT w.page_id, h.article_id, h.next_id, list_append(visited, h.page_id)
    FROM walk w JOIN hop h ON h.page_id = w.next_id
    WHERE w.article_id IS NULL AND NOT list_contains(visited, h.page_id)
)
SELECT page_id,
       CASE WHEN article_id IS NOT NULL THEN 'resolved'
            WHEN next_id IS NOT NULL THEN 'loop'
            ELSE 'broken' END AS status,
       article_id AS final_id,
       CASE WHEN article_id IS NOT NULL THEN len(visited) END AS hops
FROM walk
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(visited) DESC) = 1
