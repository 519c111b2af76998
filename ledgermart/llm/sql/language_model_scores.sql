WITH
worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^ \t-\r[:punct:]]+') AS words FROM ${folded_texts}),
grams AS (
    SELECT *, lag(word) OVER in_order AS before, lag(word, 2) OVER in_order AS before_that
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
-- How often the other documents have any word, and the last one, two and three words.
counted AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS one,
        if(place < 2, 0, count(*) OVER (PARTITION BY word, before)
            - count(*) OVER (PARTITION BY word, before, doc_id)) AS two,
        if(place < 3, 0, count(*) OVER (PARTITION BY word, before, before_that)
            - count(*) OVER (PARTITION BY word, before, before_that, doc_id)) AS three
    FROM grams),
scored AS (
    SELECT doc_id, one = 0 AS unseen, CASE
        WHEN three > 0 THEN three / lag(two) OVER in_order
        WHEN two > 0 THEN pow(0.4, least(place, 3) - 2) * two / lag(one) OVER in_order
        ELSE pow(0.4, least(place, 3) - 1) * greatest(one, 0.4) / greatest(total, 1) END AS score
    FROM counted
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unseen) AS n_unseen,
    coalesce(sum(log10(score)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
