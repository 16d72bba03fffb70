"""DuckDB reference SQL for some of the predefined queries, run against a ``documents`` view.

The statements are written for clarity rather than scale. The tests validate the Spark results against them.
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, n, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, n AS first_line, lead(n, 2) OVER in_order AS last_line,
        [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY n)
), repeats AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS n, true AS is_removed FROM repeats
)
SELECT doc_id,
    if(count(n) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (is_removed IS NULL), '')) AS text,
    count(n) AS n_lines,
    count(is_removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, n)
GROUP BY doc_id
"""

NEAR_DEDUP_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', one, other) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS one, unnest(words[2:]) AS other FROM worded)
    WHERE other IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
