SELECT device_model, count(*) AS users,
    sum((SELECT count(*) FROM entries WHERE user_id = owner))::BIGINT AS entries,
    sum((SELECT sum(amount) FROM entries WHERE user_id = owner)) AS amount,
    avg((SELECT avg(rating) FROM snapshots WHERE id = owner)) AS rating
FROM (SELECT DISTINCT device_model, user_id AS owner FROM app_events)
WHERE device_model IS NOT NULL AND owner IS NOT NULL GROUP BY device_model
