WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, string_agg(word, ' ') OVER (
        PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS MATERIALIZED (
    SELECT node, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (node) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.node AS a, y.node AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)),
reached(node, other_id) AS (
    SELECT node, doc_id FROM sizes
    UNION
    SELECT b, other_id FROM reached JOIN links ON node = a)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (node)
GROUP BY node, doc_id, n_shingles
