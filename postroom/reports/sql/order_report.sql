SELECT * FROM $recent_counts ORDER BY num_recent DESC, num_emails DESC, from_2ld
