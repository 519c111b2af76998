WITH
lines AS (
    SELECT doc_id, generate_subscripts(written, 1) - 1 AS number, unnest(written) AS line,
        list_distinct(regexp_extract_all(unnest(folded), '[^ \t-\r]+')) AS tokens
    FROM (SELECT doc_id, coalesce(string_split(documents.text, chr(10)), [NULL]) AS written,
              string_split(lowered.text, chr(10)) AS folded
          FROM documents JOIN ${folded_texts} AS lowered USING (doc_id))),
held AS (SELECT doc_id, number, len(tokens) AS size, unnest(tokens) AS token FROM lines),
repeats AS (
    SELECT DISTINCT later.doc_id, later.number, true AS removed
    FROM held AS later JOIN held AS earlier USING (token)
    WHERE [earlier.doc_id, earlier.number] < [later.doc_id, later.number]
        AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.doc_id, later.number, later.size, earlier.doc_id, earlier.number, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*)))
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), min(left(line, 0)))
        AS text,
    count(*) AS n_lines,
    coalesce(list(number ORDER BY number) FILTER (removed), []) AS removed_lines
FROM lines LEFT JOIN repeats USING (doc_id, number)
GROUP BY doc_id
