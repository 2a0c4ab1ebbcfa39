SELECT position, title, page_id, count(*) OVER () AS n_lines FROM numbered
