WITH mail AS (SELECT * FROM emails)
SELECT * FROM $enriched_mail
