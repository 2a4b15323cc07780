WITH keyed AS (SELECT *, from_addr AS report_key FROM $first_arrivals)
SELECT * RENAME (report_key AS email_from) FROM $activity_by_key
