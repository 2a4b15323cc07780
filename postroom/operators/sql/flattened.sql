-- The rows of `nested` as rows of the message table, behind any further columns they have.
SELECT
    * EXCLUDE (msg_id, thread_id, label_ids, payload, size_estimate, history_id, internal_date),
    msg_id,
    thread_id AS msg_thread_id,
    coalesce(array_to_string(label_ids, ','), '') AS label_ids,
    [h FOR h IN payload.headers IF h.name = 'From'][1].value AS raw_from,
    [h FOR h IN payload.headers IF h.name = 'To'][1].value AS raw_to,
    [h FOR h IN payload.headers IF h.name = 'Cc'][1].value AS raw_cc,
    [h FOR h IN payload.headers IF h.name = 'Bcc'][1].value AS raw_bcc,
    [h FOR h IN payload.headers IF h.name = 'Delivered-To'][1].value AS raw_delivered_to,
    [h FOR h IN payload.headers IF h.name = 'Reply-To'][1].value AS raw_reply_to,
    TRY_CAST(regexp_extract(internal_date, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS date_ts,
    [h FOR h IN payload.headers IF h.name = 'Subject'][1].value AS raw_subject,
    size_estimate AS size_est,
    TRY_CAST(regexp_extract(history_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS history_id,
    '' AS from_addr, '' AS from_host, '' AS from_2ld,
    '' AS to_addr, '' AS to_host, '' AS to_2ld,
    '' AS cc, '' AS cc_host, '' AS cc_2ld,
    '' AS bcc, '' AS bcc_host, '' AS bcc_2ld,
    '' AS delivered_to, '' AS delivered_to_host, '' AS delivered_to_2ld,
    '' AS reply_to, '' AS reply_to_host, '' AS reply_to_2ld
FROM nested
