WITH RECURSIVE reach (page_id, hops) AS (
    SELECT page_id, 0::BIGINT FROM title_ids WHERE title = 'Front_Portal'
    UNION
    SELECT target_id, hops + 1 FROM reach JOIN arcs ON source_id = page_id WHERE hops < 3
), kept AS (
    SELECT page_id, title, min(hops) AS hops FROM reach JOIN articles USING (page_id) GROUP BY ALL
)
SELECT source_id, target_id, s.title AS source_title, t.title AS target_title, s.hops AS source_hops,
       t.hops AS target_hops
FROM arcs JOIN kept s ON s.page_id = source_id JOIN kept t ON t.page_id = target_id
