SELECT
    from_2ld,
    max(date_ts) AS max_date_ts,
    min(date_ts) AS min_date_ts,
    first(raw_subject ORDER BY date_ts DESC, msg_id) FILTER (date_ts IS NOT NULL)
        AS last_raw_subject,
    first(raw_subject ORDER BY date_ts, msg_id) FILTER (date_ts IS NOT NULL) AS first_raw_subject
FROM $enrich_addresses
GROUP BY from_2ld
