WITH mail AS (SELECT * FROM $refetched_rows),
parsed AS (SELECT msg_id, COLUMNS('^(from|to|cc|bcc|delivered_to|reply_to)') FROM $enriched_mail),
stored AS (SELECT COLUMNS('^(msg|label|raw|date|size|history)_') FROM emails)
SELECT * FROM emails ANTI JOIN parsed USING (msg_id)
UNION ALL
SELECT * FROM stored JOIN parsed USING (msg_id)
