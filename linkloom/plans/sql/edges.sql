SELECT target_id, source_id FROM edges
