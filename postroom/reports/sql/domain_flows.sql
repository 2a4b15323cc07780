WITH flows AS (
    SELECT sender_domain, recipient_domain, count(DISTINCT msg_id) AS num_emails
    FROM (
        SELECT *, unnest(string_split(concat_ws(',', to_2ld, cc_2ld, bcc_2ld), ','))
            AS recipient_domain
        FROM (SELECT *, unnest(string_split(from_2ld, ',')) AS sender_domain FROM $enrich_addresses)
    )
    WHERE sender_domain != '' AND recipient_domain != ''
    GROUP BY ALL
)
SELECT *, num_emails / sum(num_emails) OVER (PARTITION BY sender_domain) AS sender_share FROM flows
