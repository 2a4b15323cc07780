WITH synced AS (SELECT * FROM $sync_and_enrich), sides AS (
    SELECT msg_id, unnest([from_addr, to_addr, cc, bcc, delivered_to, reply_to]) AS parsed,
        unnest([raw_from, raw_to, raw_cc, raw_bcc, raw_delivered_to, raw_reply_to]) AS raw
    FROM synced
), erased AS (
    SELECT msg_id
    FROM sides,
        unnest(['desk@home.example', 'archive@home.example', 'notify@mail.sogariko.example']) t(one)
    WHERE if(parsed = '', contains(lower(raw), one), one IN string_split(parsed, ','))
), remaining AS (SELECT * FROM synced ANTI JOIN erased USING (msg_id))
SELECT * FROM (
    WITH emails AS (FROM remaining)
    SELECT 'emails' AS stored_in, msg_id AS row_key, 1 AS num_emails,
        NULL AS last_raw_subject, NULL AS first_raw_subject
    FROM emails
    UNION ALL SELECT 'message_count', '', num_emails, NULL, NULL FROM $message_count
    UNION ALL SELECT 'daily_counts', coalesce(date, ''), num_emails, NULL, NULL FROM $daily_counts
    UNION ALL SELECT 'pair_stats', from_addr || ' ' || to_addr, msg_count, NULL, NULL
    FROM $pair_stats
    UNION ALL SELECT 'sender_stats', email_from, num_emails, last_raw_subject, first_raw_subject
    FROM $sender_stats
    UNION ALL SELECT 'domain_stats', from_2ld, num_emails, last_raw_subject, first_raw_subject
    FROM $domain_stats
    UNION ALL SELECT 'recent_sender_stats', email_from, num_emails_last_6months,
        last_raw_subject, first_raw_subject
    FROM $recent_sender_stats
)
