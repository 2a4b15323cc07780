WITH incoming AS (SELECT * FROM $refetched_rows)
SELECT * FROM emails ANTI JOIN incoming USING (msg_id)
UNION ALL
SELECT * FROM incoming
