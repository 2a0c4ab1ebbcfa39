SELECT title, page_id FROM articles
