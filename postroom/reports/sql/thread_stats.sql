SELECT
    msg_thread_id,
    count(*) AS num_emails,
    count(*) FILTER ('UNREAD' IN labels) AS num_unread,
    len(list_distinct(flatten(list(senders || recipients)))) AS num_participants,
    CAST(sum(coalesce(size_est, 0)) AS BIGINT) AS total_size,
    min(date_ts) AS first_date_ts,
    max(date_ts) AS last_date_ts,
    first(raw_subject ORDER BY date_ts, msg_id) FILTER (date_ts IS NOT NULL) AS first_raw_subject
FROM $mail_facts
WHERE msg_thread_id IS NOT NULL
GROUP BY msg_thread_id
