WITH first_listed AS (
    SELECT *
    FROM $listed_ids
    WHERE kind = 'messages' AND listed_id NOT IN (SELECT msg_id FROM emails)
    QUALIFY row_number() OVER (PARTITION BY listed_id ORDER BY page_id, pos) = 1
)
SELECT listed_id AS msg_id, run_id, page_id,
    CAST((row_number() OVER (PARTITION BY page_id ORDER BY pos) - 1) // 100 AS INTEGER) AS batch_no
FROM first_listed
