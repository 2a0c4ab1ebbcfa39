WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n_common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one_id, other_id, 2 * n_common = one.n_shingles + other.n_shingles AS is_equal
    FROM shared JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_common >= 80 * (one.n_shingles + other.n_shingles - n_common)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON one_id = reached_id
)
SELECT doc_id,
       n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(other_id) FROM links WHERE one_id = doc_id AND is_equal), doc_id) AS set_id
FROM sizes
