WITH facts AS (SELECT * FROM $mail_facts)
SELECT from_addr, count(*) AS num_recent, count(*) FILTER ('UNREAD' IN labels) AS num_unread,
    CAST(sum(coalesce(size_est, 0)) AS BIGINT) AS recent_size
FROM facts
WHERE date_ts >= 1704240000000
    AND NOT list_has_any(labels, ['SENT', 'DRAFT'])
    AND regexp_full_match(from_addr, '[^,]+')
    AND from_addr NOT IN (SELECT unnest(recipients) FROM facts WHERE 'SENT' IN labels)
GROUP BY from_addr
HAVING num_recent >= 5 AND 10 * num_unread >= 7 * num_recent
