SELECT from_2ld, CAST(row_number() OVER w AS INTEGER) AS place, msg_id, size_est, date_ts,
    raw_subject
FROM $enrich_addresses
WHERE size_est IS NOT NULL
WINDOW w AS (PARTITION BY from_2ld ORDER BY size_est DESC, msg_id)
QUALIFY place <= 5
