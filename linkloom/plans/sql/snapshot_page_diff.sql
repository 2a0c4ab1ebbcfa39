WITH later AS (
    SELECT * FROM dumped_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY line_id DESC, tuple_no DESC) = 1
)
SELECT coalesce(o.page_id, n.page_id) AS page_id,
       CASE WHEN o.page_id IS NULL THEN 'created'
            WHEN n.page_id IS NULL THEN 'deleted'
            WHEN o.page_namespace != n.page_namespace OR o.page_title != n.page_title THEN 'moved'
            WHEN n.is_redirect AND o.page_is_redirect IS DISTINCT FROM 1 THEN 'to_redirect'
            WHEN o.page_is_redirect = 1 AND NOT n.is_redirect THEN 'from_redirect' END AS change,
       o.page_namespace AS old_namespace, o.page_title AS old_title,
       n.page_namespace AS new_namespace, n.page_title AS new_title
FROM wiki_page o FULL JOIN later n ON n.page_id = o.page_id
WHERE change IS NOT NULL
