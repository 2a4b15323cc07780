SELECT num_emails_last_6months, all_time.* EXCLUDE (num_emails, num_senders)
FROM $sender_stats AS all_time
JOIN (
    SELECT from_addr, count(*) AS num_emails_last_6months
    FROM $enrich_addresses
    WHERE date_ts >= 1704240000000
    GROUP BY ALL
) ON from_addr = email_from
ORDER BY num_emails_last_6months DESC, last_email_date DESC, email_from
