SELECT email_from AS from_addr, last_raw_subject, first_raw_subject FROM $sender_stats
