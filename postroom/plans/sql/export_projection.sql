SELECT msg_id, msg_thread_id AS thread_id, COLUMNS('^(from|to|cc|bcc)'), COLUMNS('^reply_to'),
    COLUMNS('^delivered_to'), date_ts, raw_subject AS subject, size_est
FROM $enrich_addresses
