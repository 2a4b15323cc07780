SELECT
    address,
    count(*) AS num_emails,
    count(*) FILTER (list_contains(string_split(to_addr, ','), address)) AS num_to,
    count(*) FILTER (list_contains(string_split(cc, ','), address)) AS num_cc,
    count(*) FILTER (list_contains(string_split(bcc, ','), address)) AS num_bcc,
    count(DISTINCT from_addr) AS num_senders,
    max(date_ts) AS last_date_ts
FROM (SELECT *, unnest(recipients) AS address FROM $mail_facts)
GROUP BY address
