"""DuckDB reference SQL for the two similarity queries, using brute-force shingle comparison."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT 'item' AS side, item_id AS id, row_number() OVER () AS row_no, text FROM benchmark
    UNION ALL SELECT 'doc', doc_id, row_number() OVER (), text FROM documents
), worded AS (
    SELECT side, id, row_no,
           regexp_extract_all(lower(text), '[0-9a-z\x{c0}-\x{1fff}\x{2040}-\x{10ffff}]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, row_no,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded JOIN widths ON side = 'doc' OR width = least(len(words), 5)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS item_shingles FROM shingles WHERE side = 'item'
)
SELECT docs.id AS doc_id, items.id AS item_id, item_shingles, count(*) AS shared_shingles,
       count(*) / item_shingles AS containment
FROM shingles docs JOIN items USING (shingle)
WHERE docs.side = 'doc'
GROUP BY docs.row_no, docs.id, items.row_no, items.id, item_shingles
HAVING 10 * count(*) >= 8 * item_shingles
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
