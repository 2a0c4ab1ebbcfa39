SELECT unnest(['csv', 'parquet']) AS file_format, rd_from, rd_namespace, rd_title, rd_interwiki, rd_fragment
FROM wiki_redirect
