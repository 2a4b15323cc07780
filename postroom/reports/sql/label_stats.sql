WITH labelled AS (
    SELECT *, list_distinct(regexp_extract_all(label_ids, '[^,]+')) AS labels FROM emails
), uses AS (
    SELECT *, unnest(if(labels = [], [''], labels)) AS label_id FROM labelled
)
SELECT label_id, label_name, label_type, count(msg_id) AS num_emails,
    count(*) FILTER ('UNREAD' IN labels) AS num_unread,
    count(DISTINCT msg_thread_id) AS num_threads,
    CAST(sum(coalesce(size_est, 0)) AS BIGINT) AS total_size
FROM uses FULL JOIN mail_labels USING (label_id)
GROUP BY ALL
