SELECT msg_id, thread_id, fetch_id, coalesce(list_contains(label_ids, 'INBOX'), false) AS matched
FROM $latest_fetches
QUALIFY matched OR (thread_id IS NOT NULL AND bool_or(matched) OVER (PARTITION BY thread_id))
