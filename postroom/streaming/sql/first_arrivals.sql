-- Each fetched message as it first arrived, flattened and enriched.
WITH mail AS (
    SELECT * FROM $flatten_messages
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY fetch_id) = 1
)
SELECT * FROM $enriched_mail
