SELECT * FROM emails
UNION ALL
SELECT * EXCLUDE (batch_id) FROM $append_emails
