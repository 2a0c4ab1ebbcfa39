WITH bounded AS (
    SELECT *, coalesce(low_position, 0) AS low, coalesce(high_position, (SELECT count(*) - 1 FROM numbered)) AS high
    FROM title_lookups
), matched AS (
    SELECT lookup_id, batch_id, high, arg_min(page_id, position) AS page_id, min(position) AS found
    FROM bounded b LEFT JOIN numbered n ON n.title = b.title AND position BETWEEN low AND high
    GROUP BY ALL
)
SELECT lookup_id, batch_id, page_id, coalesce(found, -1) AS position,
       coalesce(max(found) OVER batch, max(high) OVER batch) AS batch_high
FROM matched
WINDOW batch AS (PARTITION BY batch_id)
