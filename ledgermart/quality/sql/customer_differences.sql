WITH published AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${ledgermart.plans:customer_table})
    UNPIVOT INCLUDE NULLS (was FOR field IN (COLUMNS(* EXCLUDE user_id)))
), corrected AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${ledgermart.plans:customer_table_corrected})
    UNPIVOT INCLUDE NULLS (becomes FOR field IN (COLUMNS(* EXCLUDE user_id)))
), cells AS (
    SELECT user_id, field, published.field IS NULL AS is_added, corrected.field IS NULL AS is_removed,
        was IS DISTINCT FROM becomes AND NOT (is_added OR is_removed)
        AND (regexp_matches(field, 'amount|rating|gmv')
             AND abs(try_cast(becomes AS DOUBLE) / try_cast(was AS DOUBLE) - 1) < 1e-9) IS NOT TRUE
        AS is_changed
    FROM published FULL JOIN corrected USING (user_id, field)
)
SELECT field, count(*) FILTER (is_changed) AS changed, min(user_id) FILTER (is_changed) AS example,
    count(*) FILTER (NOT (is_added OR is_removed)) AS in_both,
    count(*) FILTER (is_added) AS added, count(*) FILTER (is_removed) AS removed
FROM cells GROUP BY field
