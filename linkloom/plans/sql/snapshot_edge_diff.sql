SELECT *, 'added' AS change
FROM (SELECT target_id, source_id FROM dumped_edges EXCEPT SELECT target_id, source_id FROM edges)
UNION ALL
SELECT *, 'removed' FROM (SELECT target_id, source_id FROM edges EXCEPT SELECT target_id, source_id FROM dumped_edges)
