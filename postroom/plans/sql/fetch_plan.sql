SELECT 'messages' AS kind, msg_id AS listed_id, run_id, page_id, batch_no FROM $new_messages
UNION
SELECT 'threads', thread_id, run_id, page_id, NULL
FROM $new_threads JOIN listing_pages ON page_id = first_page_id
