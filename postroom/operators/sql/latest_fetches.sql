-- Each message's fetch with the greatest fetch_id.
SELECT *
FROM fetched_messages
WHERE msg_id != ''
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY fetch_id DESC) = 1
