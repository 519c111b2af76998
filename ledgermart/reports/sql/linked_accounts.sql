WITH RECURSIVE held AS (
    SELECT id AS user_id, 'phone' AS kind, regexp_replace(text, '[^0-9]', '', 'g') AS identifier
    FROM snapshots JOIN profile_members USING (event_id)
    WHERE path IN (['business_card', 'mobile_no'], ['business_card', 'alternate_mobile_no'])
        AND trim(identifier, '0') != ''
    UNION SELECT id, 'push', text FROM snapshots JOIN profile_members USING (event_id)
    WHERE path = ['fcm_token'] AND text != ''
    UNION SELECT user_id, 'device', device_id FROM app_events
), links AS (
    SELECT DISTINCT one.user_id AS source, other.user_id AS target
    FROM held AS one JOIN held AS other USING (kind, identifier) WHERE source != target
), reach AS (
    SELECT user_id, user_id AS reached
    FROM (SELECT id AS user_id FROM snapshots UNION SELECT user_id FROM app_events)
    WHERE user_id IS NOT NULL
    UNION SELECT user_id, target FROM reach JOIN links ON reached = source
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
