SELECT pl_from, pl_namespace, pl_title, min(pl_from_namespace) AS pl_from_namespace, changed_at
FROM current_links
GROUP BY ALL
