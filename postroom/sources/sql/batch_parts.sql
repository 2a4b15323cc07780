-- Every part of every batch with its outcome and message; position -1 for an unreadable batch.
WITH batches AS (
    SELECT DISTINCT batch_id, run_id, landed_at, json(CASE WHEN json_valid(doc) THEN doc END) AS doc
    FROM batch_responses
), arrays AS (
    SELECT *, CASE WHEN json_type(doc, '$.parts') = 'ARRAY' THEN doc -> '$.parts[*]' END AS parts
    FROM batches
), positions AS (
    SELECT batch_id, run_id, landed_at, unnest(parts) AS part,
        unnest(coalesce(range(len(parts)), [-1])) AS pos
    FROM arrays
), elements AS (
    SELECT batch_id, CAST(pos AS INTEGER) AS pos, run_id, landed_at,
        part ->> '$.statusCode' AS status_code, part -> '$.body' AS message
    FROM positions
)
SELECT
    *,
    CASE
        WHEN pos = -1 THEN 'unreadable'
        WHEN status_code IS DISTINCT FROM '200' THEN 'bad_status'
        WHEN coalesce(msg_id, '') = '' THEN 'no_id'
        ELSE 'accepted'
    END AS outcome
FROM $message_columns
