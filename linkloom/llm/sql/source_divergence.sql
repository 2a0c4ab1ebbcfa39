WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences GROUP BY ALL HAVING count(DISTINCT row_no) >= 3
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1) // sum(coalesce(n, 0) + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 1) // sum(lang_count + 1) OVER own AS q
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), scores AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, 0 AS score
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b USING (lang)
    WHERE a.source != b.source
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // b.p
    FROM shares a JOIN shares b USING (lang, term)
    WHERE a.source != b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, sum(score)::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(score) DESC, item))::INTEGER AS rank
FROM scores
GROUP BY lang, source, part, item
QUALIFY part = 'pair' OR rank <= 200
