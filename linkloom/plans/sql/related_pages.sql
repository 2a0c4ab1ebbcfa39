WITH pairs AS (
    SELECT a.target_id AS page_id, b.target_id AS related_id, count(*) AS n_shared
    FROM arcs a JOIN arcs b ON a.source_id = b.source_id AND a.target_id != b.target_id
    GROUP BY ALL HAVING n_shared >= 2
)
SELECT p.page_id, row_number() OVER (PARTITION BY p.page_id ORDER BY n_shared DESC, related_id) AS rank,
       related_id, n_shared, n_shared / (one.in_degree + other.in_degree - n_shared) AS jaccard
FROM pairs p JOIN degrees one ON one.page_id = p.page_id JOIN degrees other ON other.page_id = related_id
QUALIFY rank <= 10
