WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY target_id ORDER BY source_id) - 1) // 500 AS block_no,
           count(*) OVER (PARTITION BY target_id) AS n_sources
    FROM (SELECT DISTINCT target_id, source_id FROM edges)
)
SELECT target_id, block_no, list(source_id ORDER BY source_id) AS source_ids, n_sources FROM placed GROUP BY ALL
