WITH listed AS (
    SELECT DISTINCT run_id, kind, listed_id, coalesce(CASE kind
        WHEN 'messages' THEN listed_id IN (SELECT msg_id FROM emails)
        ELSE listed_id IN (SELECT msg_thread_id FROM emails_v1)
    END, false) AS known
    FROM $listed_ids
)
SELECT run_id, kind, count(listed_id) AS num_listed, count(*) FILTER (known) AS num_known,
    count(*) FILTER (NOT known) AS num_new
FROM (SELECT DISTINCT run_id, kind FROM listing_pages) LEFT JOIN listed USING (run_id, kind)
GROUP BY ALL
