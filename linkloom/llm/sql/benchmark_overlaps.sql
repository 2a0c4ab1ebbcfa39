WITH doc_words AS (
    SELECT doc_id, len(words) AS n_doc_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM documents)
), items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM benchmark
), item_words AS (
    SELECT item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS item_place FROM items
), windows AS (
    SELECT doc_id, item_id, n_words, n_doc_words,
           count(*) OVER (PARTITION BY doc_id, item_id, place - item_place
                          ORDER BY place RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING) AS n_equal
    FROM doc_words JOIN item_words USING (word)
), whole_lines AS (
    SELECT DISTINCT doc_id, item_id, true AS is_line
    FROM (SELECT doc_id, unnest(string_split(lower(text), chr(10))) AS line FROM documents)
    JOIN items ON words = regexp_extract_all(line, '[\p{L}\p{N}\p{M}]+')
), matches AS (
    SELECT doc_id, item_id, n_equal,
           n_words >= if(is_line, 3, 7) OR n_words = n_doc_words
           OR count(DISTINCT doc_id) OVER (PARTITION BY item_id) <= (SELECT ceil(count(*) / 1e4) FROM documents)
           AS telling
    FROM windows LEFT JOIN whole_lines USING (doc_id, item_id)
    WHERE n_equal >= least(n_words, 11)
)
SELECT doc_id,
       count(*) FILTER (telling) > 0 AS contaminated,
       count(DISTINCT item_id) AS n_items,
       min(item_id) AS first_item_id,
       max(n_equal)::INTEGER AS n_equal
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
