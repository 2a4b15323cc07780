WITH nested AS (SELECT * FROM fetched_messages)
SELECT DISTINCT fetch_id, raw_from, raw_to, raw_cc, raw_bcc, raw_delivered_to, raw_reply_to,
    raw_subject
FROM $flattened
