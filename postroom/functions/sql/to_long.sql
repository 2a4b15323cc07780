SELECT DISTINCT
    fetch_id,
    TRY_CAST(regexp_extract(internal_date, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
        AS internal_date,
    TRY_CAST(regexp_extract(history_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS history_id
FROM fetched_messages
