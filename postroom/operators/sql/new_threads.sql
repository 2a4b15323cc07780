SELECT listed_id AS thread_id, first_page_id
FROM $read_listing ANTI JOIN emails_v1 ON listed_id = msg_thread_id
WHERE kind = 'threads'
