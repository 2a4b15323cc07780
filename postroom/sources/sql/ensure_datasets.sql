SELECT 'all' AS scope, 2 AS schema_version, false AS created, 31 AS num_columns,
    count(*) AS num_emails, count(DISTINCT msg_thread_id) AS num_threads
FROM emails
UNION ALL SELECT 'all', 1, false, 30, count(*), count(DISTINCT msg_thread_id) FROM emails_v1
UNION ALL SELECT 'inbox', 2, true, 31, 0, 0
UNION ALL SELECT 'inbox', 1, true, 30, 0, 0
