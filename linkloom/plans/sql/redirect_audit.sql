WITH audited AS (
    SELECT p.page_id, p.title, rd_title AS target_title,
           CASE WHEN rd_from IS NULL THEN 'no_row'
                WHEN rd_namespace != 0 THEN 'other_namespace'
                WHEN rd_title IN (SELECT title FROM articles) THEN 'resolved'
                WHEN rd_title = p.title THEN 'self'
                WHEN rd_title IN (SELECT title FROM redirect_pages) THEN 'double'
                ELSE 'missing' END AS status
    FROM redirect_pages p LEFT JOIN wiki_redirect ON rd_from = p.page_id
)
SELECT a.*, r.page_id AS target_id FROM audited a LEFT JOIN resolved r ON r.redirect_id = a.page_id
