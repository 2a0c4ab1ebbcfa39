SELECT page_id, title, in_degree, out_degree,
       CASE WHEN in_degree + out_degree = 0 THEN 'isolated'
            WHEN in_degree = 0 THEN 'orphan'
            WHEN out_degree = 0 THEN 'dead_end'
            ELSE 'linked' END AS kind
FROM degrees
