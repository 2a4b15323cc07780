WITH attempts AS (
    SELECT DISTINCT batch_id, if(epoch_us(landed_at) < 1720396800000000, 1, 2) AS attempt
    FROM batch_responses
)
SELECT msg_id, attempt, batch_id, label_ids, date_ts
FROM $flatten_v2 JOIN attempts USING (batch_id)
WHERE msg_id NOT IN (SELECT msg_id FROM emails)
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY attempt, batch_id, pos) = 1
