WITH RECURSIVE ends (redirect_id, title, page_id) AS (
    SELECT redirect_id, title, page_id FROM resolved
    UNION
    SELECT p.page_id, p.title, e.page_id
    FROM ends e
    JOIN wiki_redirect ON rd_title = e.title AND rd_namespace = 0
    JOIN redirect_pages p ON p.page_id = rd_from
    WHERE e.title NOT IN (SELECT title FROM articles)
      AND e.redirect_id IN (SELECT min(page_id) FROM redirect_pages GROUP BY title)
), regained AS (
    SELECT title, min(page_id) AS target_id FROM ends ANTI JOIN title_ids USING (title) GROUP BY title
)
SELECT target_id, source_id FROM content_links JOIN regained USING (title)
