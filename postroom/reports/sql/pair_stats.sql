SELECT count(*) AS msg_count, max(date_ts) AS max_date_ts, min(date_ts) AS min_date_ts,
    COLUMNS('^(from|to)_')
FROM $enrich_addresses
GROUP BY ALL
ORDER BY msg_count DESC, from_addr, to_addr
