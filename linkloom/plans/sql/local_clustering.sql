WITH corners AS (
    SELECT a.page_id FROM neighbours a
    JOIN neighbours b ON b.page_id = a.page_id AND a.other_id < b.other_id
    SEMI JOIN neighbours c ON c.page_id = a.other_id AND c.other_id = b.other_id
), counted AS (
    SELECT page_id,
           (SELECT count(*) FROM neighbours n WHERE n.page_id = a.page_id) AS n_neighbours,
           (SELECT count(*) FROM corners c WHERE c.page_id = a.page_id) AS n_triangles
    FROM articles a
)
SELECT *, CASE WHEN n_neighbours < 2 THEN 0 ELSE 2 * n_triangles / (n_neighbours * (n_neighbours - 1)) END AS clustering
FROM counted
