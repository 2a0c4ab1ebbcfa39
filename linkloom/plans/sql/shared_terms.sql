-- The relations that all other statements may use.
WITH RECURSIVE
articles AS (
    SELECT page_title AS title, page_id FROM wiki_page
    WHERE page_namespace = 0 AND page_is_redirect IS DISTINCT FROM 1
),
redirect_pages AS (
    SELECT page_title AS title, page_id FROM wiki_page WHERE page_namespace = 0 AND page_is_redirect = 1
),
resolved AS (
    SELECT p.page_id AS redirect_id, p.title, min(a.page_id) AS page_id
    FROM redirect_pages p
    JOIN wiki_redirect r ON r.rd_from = p.page_id AND r.rd_namespace = 0
    JOIN articles a ON a.title = r.rd_title
    GROUP BY p.page_id, p.title
),
dictionary AS (
    SELECT title, page_id FROM articles UNION ALL SELECT title, page_id FROM resolved
),
numbered AS (
    SELECT row_number() OVER (ORDER BY title, page_id) - 1 AS position, title, page_id FROM dictionary
),
folded AS (
    SELECT lower(replace(trim(title, ' '), ' ', '_')) AS folded_title, title, page_id FROM dictionary
),
title_ids AS (
    SELECT title, min(page_id) AS page_id FROM dictionary GROUP BY title
),
content_links AS (
    SELECT pl_title AS title, pl_from AS source_id FROM wiki_pagelinks WHERE pl_namespace = 0 AND pl_from_namespace = 0
),
edges AS (
    SELECT page_id AS target_id, source_id, title FROM content_links JOIN title_ids USING (title)
),
arcs AS MATERIALIZED (
    SELECT DISTINCT source_id, target_id FROM edges
    WHERE source_id != target_id AND source_id IN (SELECT page_id FROM articles)
),
neighbours AS MATERIALIZED (
    SELECT source_id AS page_id, target_id AS other_id FROM arcs UNION SELECT target_id, source_id FROM arcs
),
degrees AS MATERIALIZED (
    SELECT page_id, title,
           (SELECT count(*) FROM arcs WHERE target_id = page_id) AS in_degree,
           (SELECT count(*) FROM arcs WHERE source_id = page_id) AS out_degree
    FROM articles
),

latest_link_changes AS (
    SELECT * FROM link_changes WHERE op IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY pl_from, pl_namespace, pl_title
                               ORDER BY changed_at DESC, change_id DESC) = 1
),
current_links AS (
    SELECT pl_from, pl_namespace, pl_title, pl_from_namespace, changed_at FROM latest_link_changes WHERE op = 'add'
    UNION ALL
    SELECT pl_from, pl_namespace, pl_title, pl_from_namespace, NULL
    FROM wiki_pagelinks ANTI JOIN latest_link_changes USING (pl_from, pl_namespace, pl_title)
),
current_pages AS (
    SELECT page_id, page_namespace, page_title, page_is_redirect, rd_namespace, rd_title FROM page_changes
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op != 'delete'
    UNION ALL
    SELECT page_id, page_namespace, page_title, page_is_redirect, rd_namespace, rd_title
    FROM wiki_page LEFT JOIN wiki_redirect ON rd_from = page_id
    WHERE page_id NOT IN (SELECT page_id FROM page_changes)
),
current_title_ids AS (
    SELECT p.page_title AS title, min(a.page_id) AS page_id
    FROM current_pages p
    JOIN current_pages a ON a.page_title = CASE WHEN p.page_is_redirect IS DISTINCT FROM 1 THEN p.page_title
                                                WHEN p.rd_namespace = 0 THEN p.rd_title END
    WHERE p.page_namespace = 0 AND p.page_title IS NOT NULL
      AND a.page_namespace = 0 AND a.page_is_redirect IS DISTINCT FROM 1
    GROUP BY p.page_title
),
page_timeline AS (
    SELECT page_id, changed_at AS since, op != 'delete' AS present,
           page_namespace, page_title, page_is_redirect IS NOT DISTINCT FROM 1 AS is_redirect
    FROM page_changes
    QUALIFY row_number() OVER (PARTITION BY page_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT page_id, NULL, true, page_namespace, page_title, page_is_redirect IS NOT DISTINCT FROM 1 FROM wiki_page
),

-- One letter per column: Bigint, Int or String, in capitals if it is never null.
dump_layouts (dump_table, layout) AS (
    VALUES ('page', 'BISsissssssss'), ('redirect', 'BISss'), ('pagelinks', 'BISI')
),
dump_statements AS (
    SELECT line_id, dump_date, dump_table, layout,
           regexp_extract(line_text, '(?s) VALUES (.*)', 1) AS value_list,
           regexp_full_match(
               regexp_replace(value_list, '(?s)''(?:[^''\\]|\\.)*''|[^'',()]+', 'f', 'g'),
               '\(f(,f)*\)(,\(f(,f)*\))*f'
           ) AND ends_with(value_list, ');') AS has_syntax
    FROM dump_lines JOIN dump_layouts USING (dump_table)
    WHERE starts_with(line_text, 'INSERT INTO')
),
dump_tuples AS (
    SELECT *, regexp_extract_all(tuple_text, '(?s)''(?:[^''\\]|\\.)*''|[^'',()]+') AS fields
    FROM (
        SELECT line_id, dump_date, dump_table, layout,
               unnest(tuples) AS tuple_text, unnest(range(len(tuples))) AS tuple_no
        FROM (
            SELECT *, regexp_extract_all(value_list, '(?s)\(((?:[^''()]|''(?:[^''\\]|\\.)*'')*)\)', 1) AS tuples
            FROM dump_statements WHERE has_syntax
        )
    )
),
dump_faults AS (
    SELECT line_id, 'syntax' AS reason FROM dump_statements WHERE NOT has_syntax
    UNION
    SELECT line_id, 'field_count' FROM dump_tuples WHERE len(fields) != len(layout)
    UNION
    SELECT line_id, 'bad_value'
    FROM (SELECT line_id, unnest(fields) AS field, unnest(string_split(layout, '')) AS kind FROM dump_tuples)
    WHERE CASE WHEN field = 'NULL' THEN kind = upper(kind)
               WHEN upper(kind) = 'S' THEN false
               WHEN NOT regexp_full_match(field, '-?[0-9]+') THEN true
               WHEN kind = 'B' THEN TRY_CAST(field AS BIGINT) IS NULL
               ELSE TRY_CAST(field AS INTEGER) IS NULL END
),
accepted_tuples AS (
    SELECT *, list_transform(fields, lambda field:
        CASE WHEN field = 'NULL' THEN NULL
             WHEN NOT starts_with(field, '''') THEN field
             WHEN NOT contains(field, '\') THEN field[2:-2]
             ELSE array_to_string(list_transform(regexp_extract_all(field[2:-2], '(?s)\\?.'), lambda piece:
                 CASE piece WHEN '\0' THEN chr(0) WHEN '\b' THEN chr(8) WHEN '\n' THEN chr(10)
                            WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9) WHEN '\Z' THEN chr(26)
                            ELSE right(piece, 1) END), '') END) AS v
    FROM dump_tuples WHERE line_id NOT IN (SELECT line_id FROM dump_faults)
),
dumped_pages AS (
    SELECT TRY_CAST(v[1] AS BIGINT) AS page_id, TRY_CAST(v[2] AS INTEGER) AS page_namespace, v[3] AS page_title,
           v[5] IS NOT NULL AND TRY_CAST(v[5] AS INTEGER) = 1 AS is_redirect, v, line_id, tuple_no
    FROM accepted_tuples WHERE dump_date = '20190301' AND dump_table = 'page'
),
dumped_redirects AS (
    SELECT dump_date, TRY_CAST(v[1] AS BIGINT) AS rd_from, TRY_CAST(v[2] AS INTEGER) AS rd_namespace,
           v[3] AS rd_title, v[4] AS rd_interwiki, v[5] AS rd_fragment
    FROM accepted_tuples WHERE dump_table = 'redirect'
),
dumped_links AS (
    SELECT TRY_CAST(v[1] AS BIGINT) AS pl_from, TRY_CAST(v[2] AS INTEGER) AS pl_namespace, v[3] AS pl_title,
           TRY_CAST(v[4] AS INTEGER) AS pl_from_namespace
    FROM accepted_tuples WHERE dump_date = '20190301' AND dump_table = 'pagelinks'
),
dumped_articles AS (
    SELECT page_title AS title, page_id FROM dumped_pages WHERE page_namespace = 0 AND NOT is_redirect
),
dumped_targets AS (
    SELECT rd_from AS redirect_id, rd_title AS target_title FROM dumped_redirects
    WHERE dump_date = '20190301' AND rd_namespace = 0
),
dumped_resolved AS (
    SELECT p.page_title AS title, a.page_id
    FROM dumped_pages p
    JOIN (SELECT redirect_id, min(target_title) AS title FROM dumped_targets GROUP BY ALL) t ON redirect_id = p.page_id
    JOIN (SELECT title, min(page_id) AS page_id FROM dumped_articles GROUP BY ALL) a ON a.title = t.title
    WHERE p.page_namespace = 0 AND p.is_redirect
),
dumped_dictionary AS (
    SELECT * FROM dumped_articles UNION ALL SELECT * FROM dumped_resolved
),
dumped_edges AS (
    SELECT page_id AS target_id, pl_from AS source_id
    FROM dumped_links
    JOIN (SELECT title, min(page_id) AS page_id FROM dumped_dictionary GROUP BY ALL) ON title = pl_title
    WHERE pl_namespace = 0 AND pl_from_namespace = 0
)
