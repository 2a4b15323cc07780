WITH keyed AS (SELECT *, from_2ld AS report_key FROM $sync_and_enrich),
added AS (
    SELECT report_key, count(*) FILTER (msg_id NOT IN (SELECT msg_id FROM emails)) AS num_added
    FROM keyed
    GROUP BY report_key
)
SELECT * RENAME (report_key AS from_2ld)
FROM (SELECT * FROM $activity_by_key JOIN added USING (report_key))
