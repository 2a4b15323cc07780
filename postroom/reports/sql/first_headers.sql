-- Each message as last fetched, with its first Date and threading headers in any letter case.
SELECT *
FROM $latest_fetches
LEFT JOIN (
    SELECT
        msg_id,
        first(value ORDER BY pos) FILTER (header_name = 'date') AS date_header,
        first(value ORDER BY pos) FILTER (header_name = 'message-id') AS own_id,
        first(value ORDER BY pos) FILTER (header_name = 'in-reply-to') AS in_reply_to,
        first(value ORDER BY pos) FILTER (header_name = 'references') AS earlier_ids
    FROM $fetched_headers
    GROUP BY msg_id
) USING (msg_id)
