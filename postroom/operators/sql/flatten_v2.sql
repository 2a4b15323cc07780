WITH nested AS (
    SELECT * EXCLUDE (run_id, landed_at, status_code, outcome)
    FROM $batch_parts
    WHERE outcome = 'accepted'
)
SELECT * REPLACE (CAST(NULL AS BIGINT) AS history_id) FROM $flattened
