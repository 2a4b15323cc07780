-- Enriched mail with its lists split, and its UTC time and day.
SELECT
    *,
    string_split(label_ids, ',') AS labels,
    list_distinct(regexp_extract_all(from_addr, '[^,]+')) AS senders,
    list_distinct(regexp_extract_all(concat_ws(',', to_addr, cc, bcc), '[^,]+')) AS recipients,
    epoch_ms(date_ts // 1000 * 1000) AS utc_time,
    CAST(utc_time AS DATE) AS day
FROM $enrich_addresses
