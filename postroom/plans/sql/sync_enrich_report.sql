WITH mail AS (SELECT * FROM $sync_threads),
keyed AS (SELECT *, from_2ld AS report_key FROM $enriched_mail)
SELECT * RENAME (report_key AS from_2ld) FROM $activity_by_key
