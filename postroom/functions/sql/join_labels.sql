SELECT DISTINCT fetch_id, coalesce(array_to_string(label_ids, ','), '') AS label_ids
FROM fetched_messages
