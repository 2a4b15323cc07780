WITH nested AS (SELECT * EXCLUDE (doc_thread_id) FROM $thread_messages)
SELECT * EXCLUDE (history_id) FROM $flattened
