WITH RECURSIVE messages AS (SELECT * FROM $first_headers),
mentions AS (
    SELECT msg_id, unnest(list_concat(
        regexp_extract_all(own_id, '<[^<>]+>')[:1],
        regexp_extract_all(in_reply_to, '<[^<>]+>'),
        regexp_extract_all(earlier_ids, '<[^<>]+>'),
        ['thread ' || thread_id]
    )) AS token
    FROM messages
), joins AS (
    SELECT DISTINCT a.msg_id, b.msg_id AS other FROM mentions AS a JOIN mentions AS b USING (token)
), reachable (msg_id, origin) AS (
    SELECT msg_id, msg_id FROM messages
    UNION
    SELECT other, origin FROM reachable JOIN joins USING (msg_id) WHERE origin < other
)
SELECT msg_id, conversation_id, count(*) OVER w AS num_messages,
    count(DISTINCT thread_id) OVER w AS num_threads
FROM (SELECT msg_id, min(origin) AS conversation_id FROM reachable GROUP BY msg_id)
JOIN messages USING (msg_id)
WINDOW w AS (PARTITION BY conversation_id)
