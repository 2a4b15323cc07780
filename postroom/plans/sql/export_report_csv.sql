SELECT num_emails, num_senders, coalesce(COLUMNS(* EXCLUDE (num_emails, num_senders)), '')
FROM $sender_stats
