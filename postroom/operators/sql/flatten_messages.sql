WITH nested AS (SELECT * EXCLUDE (fetched_at) FROM fetched_messages WHERE msg_id != '')
SELECT DISTINCT * FROM $flattened
