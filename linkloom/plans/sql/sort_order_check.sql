SELECT run_id, count(*) AS n_lines,
       count(*) FILTER (line_text < previous) AS n_descents,
       count(*) FILTER (line_text = previous) AS n_repeats,
       min(line_id) FILTER (line_text < previous) AS first_descent_id,
       n_descents = 0 AS is_sorted
FROM (SELECT *, lag(line_text) OVER (PARTITION BY run_id ORDER BY line_id) AS previous FROM run_lines)
GROUP BY run_id
