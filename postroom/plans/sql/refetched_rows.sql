-- Each fetched message's latest state as a row of the message table.
SELECT * EXCLUDE (fetch_id)
FROM $flatten_messages
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY fetch_id DESC) = 1
