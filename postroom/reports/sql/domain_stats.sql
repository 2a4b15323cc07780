WITH keyed AS (SELECT *, from_2ld AS report_key FROM $enrich_addresses)
SELECT * RENAME (report_key AS from_2ld)
FROM $activity_by_key
ORDER BY num_senders DESC, num_emails DESC, last_email_date DESC NULLS LAST, from_2ld
