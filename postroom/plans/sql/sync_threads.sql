WITH nested AS (
    SELECT * FROM $thread_messages ANTI JOIN emails_v1 ON doc_thread_id = msg_thread_id
), incoming AS (
    SELECT * EXCLUDE (doc_id, pos, doc_thread_id, history_id)
    FROM $flattened
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY doc_id DESC, pos DESC) = 1
)
SELECT * FROM emails_v1 ANTI JOIN incoming USING (msg_id)
UNION ALL
SELECT * FROM incoming
