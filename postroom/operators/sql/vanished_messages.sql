SELECT msg_id, date_ts, size_est, EXISTS (
    SELECT 1 FROM history_records AS record
    WHERE record.msg_id = emails.msg_id AND change_type = 'messageDeleted'
) AS confirmed
FROM emails
WHERE msg_id NOT IN (SELECT listed_id FROM $listed_ids WHERE kind = 'messages')
