WITH stored AS (SELECT * FROM $enrich_addresses)
SELECT 'sender' AS lookup, * FROM stored WHERE from_addr = 'desk@home.example'
UNION ALL
SELECT 'domain', * FROM stored WHERE from_2ld = 'home.example'
UNION ALL
SELECT 'domain_time', * FROM stored
WHERE from_2ld = 'sogariko.example' AND date_ts >= 1704067200000 AND date_ts < 1711929600000
