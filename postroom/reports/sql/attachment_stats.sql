WITH sections AS (
    SELECT msg_id, unnest(payload.sections) AS section,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM $latest_fetches
)
SELECT
    translate(coalesce(section.mime_type, ''), capitals, lower(capitals)) AS mime_type,
    translate(regexp_extract(section.filename, '\.([^.]*)$', 1), capitals, lower(capitals))
        AS extension,
    count(*) AS num_attachments,
    count(DISTINCT msg_id) AS num_messages,
    CAST(sum(coalesce(section.body_size, 0)) AS BIGINT) AS total_bytes,
    max(section.body_size) AS max_bytes
FROM sections
WHERE section.filename != ''
GROUP BY 1, 2
