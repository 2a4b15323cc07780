WITH mail AS (SELECT * FROM $sync_messages)
SELECT * FROM $enriched_mail
