WITH offers AS (
    SELECT DISTINCT left(folded_title, n) AS prefix, page_id
    FROM folded JOIN range(1, 6) typed (n) ON n <= length(folded_title)
)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY in_degree DESC, page_id) AS rank,
       page_id, title, in_degree
FROM offers JOIN degrees USING (page_id)
QUALIFY rank <= 5
