SELECT regexp_extract(own_id, '<[^<>]+>') AS header_id, count(*) AS num_copies,
    min(msg_id) AS keep_msg_id,
    CAST(list_sum(list(coalesce(size_estimate, 0) ORDER BY msg_id)[2:]) AS BIGINT) AS extra_bytes
FROM $first_headers
WHERE header_id != ''
GROUP BY header_id
HAVING num_copies >= 2
