SELECT msg_id, msg_thread_id, date_ts, raw_subject, coalesce(
    list_contains(string_split(label_ids, ','), 'INBOX')
        AND contains(translate(raw_subject, 'URGENT', 'urgent'), 'urgent')
        AND date_ts >= 1672531200000,
    false
) AS matched
FROM emails
QUALIFY matched
    OR (msg_thread_id IS NOT NULL AND bool_or(matched) OVER (PARTITION BY msg_thread_id))
