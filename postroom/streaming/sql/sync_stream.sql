WITH mail AS (SELECT * EXCLUDE (batch_id) FROM $append_emails)
SELECT * FROM emails
UNION ALL
SELECT * FROM $enriched_mail
