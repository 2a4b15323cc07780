SELECT listed_id AS msg_id, count(DISTINCT run_id) AS num_runs, max(page_id) AS last_page_id
FROM $listed_ids
WHERE kind = 'messages'
    AND listed_id NOT IN (SELECT msg_id FROM emails)
    AND listed_id NOT IN (SELECT msg_id FROM $batch_parts WHERE outcome = 'accepted')
GROUP BY ALL
