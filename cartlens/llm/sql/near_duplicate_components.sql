-- uses: document_words
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_id, doc_id, list_sort(list_distinct([
               array_to_string(lower_words[start:start + 4], ' ')
               FOR start IN generate_series(1, greatest(len(lower_words) - 4, least(len(lower_words), 1)))
           ])) AS shingles
    FROM document_words
), held AS MATERIALIZED (
    SELECT row_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM sets WHERE doc_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.row_id, a.doc_id, b.doc_id AS other_id, 2 * count(*) = a.size + b.size AS is_equal
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       coalesce((SELECT min(other_id) FROM links WHERE links.row_id = sets.row_id AND is_equal),
                doc_id) AS class_id
FROM sets
