SELECT msg_thread_id, msg_id, raw_subject, (1719792000000 - date_ts) // 86400000 AS days_waiting
FROM emails
WHERE msg_thread_id IS NOT NULL AND date_ts IS NOT NULL
    AND NOT list_contains(string_split(label_ids, ','), 'DRAFT')
QUALIFY row_number() OVER (PARTITION BY msg_thread_id ORDER BY date_ts DESC, msg_id) = 1
    AND list_contains(string_split(label_ids, ','), 'SENT') AND days_waiting >= 7
