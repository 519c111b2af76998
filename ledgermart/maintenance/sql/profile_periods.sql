WITH instants AS (
    SELECT *, if(operation = 'DELETE', 'deleted',
        to_json([business_name, business_type, rating::VARCHAR])::VARCHAR) AS state
    FROM profile_rows
    WHERE document_id IS NOT NULL AND row_time IS NOT NULL
        AND (document IS NOT NULL OR operation = 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY document_id, row_time ORDER BY event_id DESC) = 1
), starts AS (
    SELECT * FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY document_id ORDER BY row_time)
), periods AS (
    SELECT *, lead(row_time) OVER (PARTITION BY document_id ORDER BY row_time) AS valid_to
    FROM starts
)
SELECT document_id, row_number() OVER (PARTITION BY document_id ORDER BY row_time)::INT AS version,
    business_name, business_type, rating, row_time AS valid_from, valid_to
FROM periods WHERE state != 'deleted'
