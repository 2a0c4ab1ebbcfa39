WITH best AS (
    SELECT row_number() OVER (ORDER BY in_degree DESC, page_id) AS rank, page_id, title, in_degree
    FROM degrees QUALIFY rank <= 100
), indirect AS (
    SELECT a.* FROM arcs a JOIN articles t ON t.page_id = a.target_id
    ANTI JOIN edges e ON e.source_id = a.source_id AND e.target_id = a.target_id AND e.title = t.title
), mutual AS (
    SELECT a.* FROM arcs a SEMI JOIN arcs back ON back.source_id = a.target_id AND back.target_id = a.source_id
)
SELECT *, (SELECT count(*) FROM indirect WHERE target_id = page_id) AS n_redirect_only,
       (SELECT count(*) FROM mutual WHERE target_id = page_id) AS n_mutual
FROM best
