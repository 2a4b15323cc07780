WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY from_2ld) AS domain_total
    FROM $mail_facts
    WHERE regexp_full_match(from_addr, '[^,]+')
)
SELECT from_2ld, reply_domain, count(*) AS num_emails,
    count(*) FILTER ('SPAM' IN labels) AS num_spam, count(*) / domain_total AS domain_share
FROM (SELECT *, unnest(list_distinct(string_split(reply_to_2ld, ','))) AS reply_domain FROM taken)
WHERE reply_domain NOT IN ('', from_2ld)
GROUP BY from_2ld, reply_domain, domain_total
