WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM ${folded_texts}),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 4], ' '))) AS shingles
    FROM worded),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY source, target, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON reached = source)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id)
    USING (doc_id)
