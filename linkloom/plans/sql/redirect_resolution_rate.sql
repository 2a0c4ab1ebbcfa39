SELECT (SELECT count(*) FROM redirect_pages) AS total,
       count(*) AS resolved,
       count(*) / nullif((SELECT count(*) FROM redirect_pages), 0) AS rate
FROM resolved
