WITH windows AS (
    SELECT DISTINCT batch_id,
        (CAST(floor(epoch_us(landed_at) / 900000000) AS BIGINT) - unnest(range(4))) * 900000
            AS window_start_ms
    FROM batch_responses
    WHERE landed_at IS NOT NULL
)
SELECT
    window_start_ms,
    count(DISTINCT batch_id) AS num_batches,
    count(*) FILTER (outcome = 'accepted') AS num_accepted,
    count(*) FILTER (outcome IN ('bad_status', 'no_id')) AS num_rejected,
    count(*) FILTER (status_code = '429') AS num_throttled,
    count(*) FILTER (outcome = 'unreadable') AS num_unreadable
FROM windows LEFT JOIN $read_batches USING (batch_id)
GROUP BY window_start_ms
