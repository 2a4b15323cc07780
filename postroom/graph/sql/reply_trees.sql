WITH RECURSIVE messages AS (
    SELECT msg_id, regexp_extract_all(own_id, '<[^<>]+>')[1] AS own,
        regexp_extract_all(in_reply_to, '<[^<>]+>')[1] AS answers
    FROM $first_headers
), parents AS (
    SELECT child.msg_id, min(parent.msg_id) AS parent_msg_id
    FROM messages AS child LEFT JOIN messages AS parent ON child.answers = parent.own
    GROUP BY child.msg_id
), rooted (msg_id, root_msg_id, depth) AS (
    SELECT msg_id, msg_id, CAST(0 AS BIGINT) FROM parents WHERE parent_msg_id IS NULL
    UNION ALL
    SELECT parents.msg_id, root_msg_id, depth + 1
    FROM rooted JOIN parents ON parent_msg_id = rooted.msg_id
)
SELECT * FROM parents LEFT JOIN rooted USING (msg_id)
