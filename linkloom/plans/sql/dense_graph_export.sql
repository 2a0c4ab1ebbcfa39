WITH nodes AS (
    SELECT row_number() OVER (ORDER BY page_id) - 1 AS node_no, page_id,
           (sum(out_degree) OVER (ORDER BY page_id) - out_degree)::BIGINT AS first_arc
    FROM degrees
), lists AS (
    SELECT source_id, list(node_no ORDER BY node_no) AS target_nos
    FROM arcs JOIN nodes ON page_id = target_id GROUP BY ALL
)
SELECT node_no, page_id, first_arc, coalesce(target_nos, []) AS target_nos
FROM nodes LEFT JOIN lists ON source_id = page_id
