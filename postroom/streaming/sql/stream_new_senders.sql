-- Every fetch counts here, so fetches rather than messages are enriched, each under its own id.
WITH archive AS (SELECT * FROM $enrich_addresses),
mail AS (
    SELECT * REPLACE (CAST(fetch_id AS VARCHAR) AS msg_id), msg_id AS fetched_id
    FROM $flatten_messages
)
SELECT from_addr, fetch_id, fetched_id AS msg_id, raw_subject,
    from_2ld NOT IN (SELECT from_2ld FROM archive) AS new_domain
FROM $enriched_mail
WHERE from_addr != '' AND from_addr NOT IN (SELECT from_addr FROM archive)
QUALIFY row_number() OVER (PARTITION BY from_addr ORDER BY fetch_id) = 1
