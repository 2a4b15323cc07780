WITH cells AS (
    SELECT * FROM (
        SELECT msg_id, CAST(COLUMNS('^(msg_thread_id|label_ids|raw_|date_ts|size_est)') AS VARCHAR)
        FROM (SELECT * FROM emails UNION ALL BY NAME SELECT * FROM emails_v1)
    ) UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (msg_id))))
), differing AS (
    SELECT msg_id, name FROM cells GROUP BY ALL HAVING count(DISTINCT [content]) = 2
)
SELECT msg_id, 'changed' AS status, string_agg(name, ',' ORDER BY list_position([
    'msg_thread_id', 'label_ids', 'raw_from', 'raw_to', 'raw_cc', 'raw_bcc', 'raw_delivered_to',
    'raw_reply_to', 'date_ts', 'raw_subject', 'size_est'
], name)) AS changed_columns
FROM differing
GROUP BY msg_id
UNION ALL SELECT msg_id, 'only_v2', '' FROM emails ANTI JOIN emails_v1 USING (msg_id)
UNION ALL SELECT msg_id, 'only_v1', '' FROM emails_v1 ANTI JOIN emails USING (msg_id)
