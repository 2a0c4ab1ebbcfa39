WITH layouts (dump_table, names) AS (
    VALUES ('page', ['page_id', 'page_namespace', 'page_title', 'page_restrictions', 'page_is_redirect',
                     'page_is_new', 'page_random', 'page_touched', 'page_links_updated', 'page_latest',
                     'page_len', 'page_content_model', 'page_lang']),
           ('redirect', ['rd_from', 'rd_namespace', 'rd_title', 'rd_interwiki', 'rd_fragment']),
           ('pagelinks', ['pl_from', 'pl_namespace', 'pl_title', 'pl_from_namespace'])
), expected AS (
    SELECT dump_date, dump_table, unnest(names) AS column_name, unnest(range(len(names))) AS expected_position
    FROM (SELECT DISTINCT dump_date, dump_table FROM dump_lines) JOIN layouts USING (dump_table)
), declared AS (
    SELECT dump_date, dump_table, regexp_extract(line_text, '^  `([^`]+)`', 1) AS column_name,
           row_number() OVER (PARTITION BY dump_date, dump_table ORDER BY min(line_id)) - 1 AS declared_position
    FROM dump_lines SEMI JOIN layouts USING (dump_table)
    WHERE column_name != ''
    GROUP BY dump_date, dump_table, column_name
)
SELECT dump_date, dump_table, column_name, declared_position, expected_position,
       CASE WHEN declared_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'extra'
            WHEN declared_position != expected_position THEN 'moved'
            ELSE 'ok' END AS status
FROM declared FULL JOIN expected USING (dump_date, dump_table, column_name)
