SELECT DISTINCT host, regexp_matches(host, '^(\d{1,3}\.){3}\d') AS is_ip_host
FROM (SELECT unnest(string_split(from_host, ',')) AS host FROM $enrich_addresses)
WHERE host != ''
