-- Every message with an id in every readable thread document.
WITH documents AS (
    SELECT DISTINCT doc_id, json(CASE WHEN json_valid(doc) THEN doc END) AS doc
    FROM thread_documents
), arrays AS (
    SELECT doc_id, doc ->> '$.id' AS doc_thread_id, doc -> '$.messages[*]' AS messages
    FROM documents
), elements AS (
    SELECT doc_id, CAST(unnest(range(len(messages))) AS INTEGER) AS pos, doc_thread_id,
        unnest(messages) AS message
    FROM arrays
)
SELECT * FROM $message_columns WHERE msg_id != ''
