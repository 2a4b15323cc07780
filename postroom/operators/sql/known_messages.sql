SELECT msg_id, msg_thread_id
FROM emails
WHERE msg_id IN (SELECT listed_id FROM $listed_ids WHERE kind = 'messages')
