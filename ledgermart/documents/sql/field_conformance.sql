WITH outcomes AS (
    SELECT field_name, event_id,
        CASE WHEN found IS NULL THEN 'missing'
            WHEN text IS NULL THEN 'json_null'
            WHEN string_value IS NULL AND int_value IS NULL AND float_value IS NULL THEN 'failed'
            ELSE 'converted' END AS outcome
    FROM requested_fields
)
SELECT field_name, count(outcome) AS documents, count(*) FILTER (outcome = 'missing') AS missing,
    count(*) FILTER (outcome = 'json_null') AS json_null,
    count(*) FILTER (outcome = 'converted') AS converted,
    count(*) FILTER (outcome = 'failed') AS failed,
    min(event_id) FILTER (outcome = 'failed') AS first_failed_event
FROM field_specs LEFT JOIN outcomes USING (field_name) GROUP BY field_name
