SELECT doc_thread_id AS thread_id, msg_id, max(doc_id) AS last_doc_id, num_stored
FROM $thread_messages
JOIN (SELECT msg_thread_id, count(*) AS num_stored FROM emails_v1 GROUP BY ALL)
    ON doc_thread_id = msg_thread_id
WHERE msg_id NOT IN (SELECT msg_id FROM emails_v1)
GROUP BY doc_thread_id, msg_id, num_stored
