SELECT CAST(row_number() OVER busiest AS INTEGER) AS place, *
FROM $sender_stats
WINDOW busiest AS (ORDER BY num_emails DESC, last_email_date DESC NULLS LAST, email_from)
QUALIFY place <= 5
ORDER BY place
