SELECT * EXCLUDE (batch_id, pos), batch_id
FROM $flatten_v2
WHERE msg_id NOT IN (SELECT msg_id FROM emails)
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY batch_id, pos) = 1
