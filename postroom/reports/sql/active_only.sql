SELECT * FROM $recent_counts WHERE num_recent > 0
