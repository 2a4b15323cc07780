WITH headers AS (SELECT * FROM $fetched_headers WHERE header_name IS NOT NULL),
per_message AS (
    SELECT header_name, msg_id, count(*) AS times, bool_or(
        spelling IN ('From', 'To', 'Cc', 'Bcc', 'Subject', 'Delivered-To', 'Reply-To')
    ) AS exact
    FROM headers
    GROUP BY ALL
), spellings AS (
    SELECT header_name, count(DISTINCT spelling) AS num_spellings FROM headers GROUP BY ALL
)
SELECT header_name, count(*) AS num_messages, count(*) FILTER (times > 1) AS num_repeated,
    num_spellings,
    count(*) FILTER (
        header_name IN ('from', 'to', 'cc', 'bcc', 'subject', 'delivered-to', 'reply-to')
        AND NOT exact
    ) AS num_missed
FROM per_message JOIN spellings USING (header_name)
GROUP BY header_name, num_spellings
