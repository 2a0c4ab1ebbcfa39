WITH periods AS (
    SELECT *, lead(since) OVER (PARTITION BY page_id ORDER BY since NULLS FIRST) AS valid_to FROM page_timeline
)
SELECT change_id, min(page_id) AS page_id, arg_min(is_redirect, page_id) AS was_redirect
FROM link_changes
LEFT JOIN periods ON present AND page_namespace = pl_namespace AND page_title = pl_title
                 AND coalesce(since <= changed_at, true) AND coalesce(changed_at < valid_to, true)
WHERE op = 'add'
GROUP BY change_id
