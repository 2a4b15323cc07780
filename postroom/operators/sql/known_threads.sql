SELECT DISTINCT msg_thread_id FROM emails_v1 WHERE msg_thread_id IS NOT NULL
