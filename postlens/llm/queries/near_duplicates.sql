WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 1], ' ') FOR i IN range(1, greatest(len(w), 2))]) AS shingle
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS w
        FROM documents
    )
    WHERE len(w) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(member) AS component_id, min(member) = doc_id AS kept
FROM reached
GROUP BY doc_id
