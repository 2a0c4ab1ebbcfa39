WITH decided AS (
    SELECT * FROM link_changes WHERE op IN ('add', 'remove') AND changed_at < TIMESTAMPTZ '2019-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY pl_from, pl_namespace, pl_title
                               ORDER BY changed_at DESC, change_id DESC) = 1
), maintained AS (
    SELECT pl_from, pl_namespace, pl_title FROM wiki_pagelinks ANTI JOIN decided USING (pl_from, pl_namespace, pl_title)
    UNION
    SELECT pl_from, pl_namespace, pl_title FROM decided WHERE op = 'add'
), dumped AS (
    SELECT pl_from, pl_namespace, pl_title FROM dumped_links
), problems AS (
    SELECT *, 'only_maintained' AS problem FROM (FROM maintained EXCEPT FROM dumped)
    UNION ALL
    SELECT *, 'only_dumped' FROM (FROM dumped EXCEPT FROM maintained)
)
SELECT problems.*, change_id AS last_change_id FROM problems LEFT JOIN decided USING (pl_from, pl_namespace, pl_title)
