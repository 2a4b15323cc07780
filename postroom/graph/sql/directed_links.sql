-- The messages from each address to each other address.
SELECT sender, recipient, count(*) AS weight, max(date_ts) AS last_date_ts
FROM (
    SELECT sender, unnest(recipients) AS recipient, date_ts
    FROM (SELECT unnest(senders) AS sender, recipients, date_ts FROM $mail_facts)
)
WHERE sender != recipient
GROUP BY ALL
