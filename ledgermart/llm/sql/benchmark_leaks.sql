WITH
worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[^ \t-\r[:punct:]]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)),
widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0),
-- An item has shingles of its own width, and a document those of every item's.
sets AS (
    SELECT is_item, id, list_distinct(list_transform(
        range(len(words) - width + 1),
        lambda skipped: array_to_string(words[skipped + 1:skipped + width], ' '))) AS shingles
    FROM worded JOIN widths ON width <= len(words)
    WHERE NOT is_item OR width = least(len(words), 5)),
held AS (SELECT is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets)
SELECT document.id AS doc_id, item.id AS item_id, count(*) / item.size AS containment
FROM held AS document JOIN held AS item USING (shingle)
WHERE item.is_item AND NOT document.is_item
GROUP BY doc_id, item_id, item.size
HAVING 5 * count(*) >= 4 * item.size
