SELECT CAST(row_number() OVER busiest AS INTEGER) AS place, *
FROM $recent_counts
WINDOW busiest AS (ORDER BY num_recent DESC, num_emails DESC, from_2ld)
QUALIFY place <= 5
ORDER BY place
