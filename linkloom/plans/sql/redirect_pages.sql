SELECT title, page_id FROM redirect_pages
