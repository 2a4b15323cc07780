-- The rows of `elements` with their JSON `message` spread over typed columns.
SELECT
    * EXCLUDE (message),
    message ->> '$.id' AS msg_id,
    message ->> '$.threadId' AS thread_id,
    from_json(message -> '$.labelIds', '["VARCHAR"]') AS label_ids,
    from_json(message -> '$.payload', '{"headers": [{"name": "VARCHAR", "value": "VARCHAR"}]}')
        AS payload,
    TRY_CAST(message ->> '$.sizeEstimate' AS BIGINT) AS size_estimate,
    message ->> '$.historyId' AS history_id,
    message ->> '$.internalDate' AS internal_date
FROM elements
