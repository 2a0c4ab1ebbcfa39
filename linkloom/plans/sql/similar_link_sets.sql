WITH sized AS (
    SELECT page_id, out_degree, target_id FROM arcs JOIN degrees ON page_id = source_id WHERE out_degree >= 8
)
SELECT a.page_id AS page_a, b.page_id AS page_b, count(*) / (a.out_degree + b.out_degree - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.target_id = b.target_id AND a.page_id < b.page_id
GROUP BY a.page_id, b.page_id, a.out_degree, b.out_degree
HAVING jaccard >= 0.8
