WITH both_directions AS (
    SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees
)
SELECT direction, degree, count(*) AS n_pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM articles) AS tail_share
FROM both_directions
GROUP BY direction, degree
