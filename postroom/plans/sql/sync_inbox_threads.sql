WITH nested AS (
    SELECT *
    FROM $thread_messages
    QUALIFY bool_or(list_contains(label_ids, 'INBOX') AND size_estimate >= 5000)
        OVER (PARTITION BY doc_id)
)
SELECT * EXCLUDE (doc_id, pos, doc_thread_id, history_id)
FROM $flattened
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY doc_id DESC, pos DESC) = 1
