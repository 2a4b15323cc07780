SELECT from_2ld, count(*) AS num_emails, count(*) FILTER (date_ts >= 1704240000000) AS num_recent
FROM $enrich_addresses
GROUP BY ALL
