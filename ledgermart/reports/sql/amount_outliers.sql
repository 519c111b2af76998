WITH centred AS (
    SELECT document_id, user_id, money AS amount,
        quantile_disc(money, 0.5) OVER (PARTITION BY user_id) AS median_amount
    FROM live_entries WHERE user_id IS NOT NULL AND money IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
), measured AS (
    SELECT *, abs(amount::DECIMAL(28, 2) - median_amount)::DECIMAL(28, 2) AS distance FROM centred
)
SELECT * EXCLUDE distance, quantile_disc(distance, 0.5) OVER (PARTITION BY user_id) AS deviation
FROM measured QUALIFY deviation > 0 AND distance > 20 * deviation
