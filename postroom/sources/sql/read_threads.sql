SELECT doc_id, pos, doc_thread_id, msg_id, thread_id AS msg_thread_id, label_ids, size_estimate,
    internal_date, CAST(coalesce(len(payload.headers), 0) AS INTEGER) AS num_headers
FROM $thread_messages
