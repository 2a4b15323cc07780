WITH applying AS (
    SELECT record.*
    FROM history_records AS record JOIN emails USING (msg_id)
    WHERE change_type IN ('labelAdded', 'labelRemoved', 'messageDeleted')
        AND (emails.history_id IS NULL OR record.history_id > emails.history_id)
), touched AS (
    SELECT msg_id, max(history_id) AS newest, bool_or(change_type = 'messageDeleted') AS deleted
    FROM applying
    GROUP BY ALL
), mentions AS (
    SELECT msg_id, unnest(label_ids) AS label, history_id, change_type = 'labelAdded' AS carried
    FROM applying
    UNION ALL
    SELECT msg_id, unnest(string_split(label_ids, ',')), NULL, true FROM emails
), decided AS (
    SELECT * FROM mentions
    QUALIFY row_number() OVER (PARTITION BY msg_id, label ORDER BY history_id DESC NULLS LAST) = 1
), relabelled AS (
    SELECT msg_id, string_agg(label, ',' ORDER BY label) AS labels
    FROM decided
    WHERE carried AND label != ''
    GROUP BY msg_id
)
SELECT emails.* REPLACE (
    if(newest IS NULL, label_ids, coalesce(labels, '')) AS label_ids,
    coalesce(newest, history_id) AS history_id
)
FROM emails LEFT JOIN touched USING (msg_id) LEFT JOIN relabelled USING (msg_id)
WHERE deleted IS NOT TRUE
