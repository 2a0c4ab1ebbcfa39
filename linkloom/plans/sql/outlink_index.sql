WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY source_id ORDER BY target_id) - 1) // 500 AS block_no,
           count(*) OVER (PARTITION BY source_id) AS n_targets
    FROM arcs
)
SELECT source_id, block_no, list(target_id ORDER BY target_id) AS target_ids, n_targets FROM placed GROUP BY ALL
