WITH aged AS (
    SELECT *, string_split(label_ids, ',') AS labels,
        (1719792000000 - date_ts) // 86400000 AS age_days
    FROM emails
)
SELECT
    msg_id,
    msg_thread_id,
    CASE
        WHEN age_days >= 30 AND 'SPAM' IN labels THEN 'SPAM'
        WHEN age_days >= 30 AND 'TRASH' IN labels THEN 'TRASH'
        WHEN age_days >= 365 AND 'CATEGORY_PROMOTIONS' IN labels THEN 'CATEGORY_PROMOTIONS'
        WHEN age_days >= 365 AND 'CATEGORY_SOCIAL' IN labels THEN 'CATEGORY_SOCIAL'
    END AS expired_label,
    age_days,
    size_est
FROM aged
QUALIFY expired_label IS NOT NULL AND NOT bool_or(labels && ['STARRED', 'IMPORTANT', 'SENT'])
    OVER (PARTITION BY msg_thread_id, if(msg_thread_id IS NULL, msg_id, NULL))
