WITH keyed AS (SELECT *, from_addr AS report_key FROM $enrich_addresses)
SELECT * RENAME (report_key AS email_from)
FROM $activity_by_key
ORDER BY num_emails DESC, last_email_date DESC NULLS LAST, email_from
