WITH timed AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(changed_at))::DATE AS day
    FROM history_records
    WHERE changed_at IS NOT NULL AND msg_id IS NOT NULL
), days AS (SELECT DISTINCT day AS today FROM timed), starts AS (
    SELECT msg_id, label_ids, history_id, DATE '-infinity' AS day FROM emails
    UNION ALL
    SELECT msg_id, coalesce(array_to_string(label_ids, ','), ''), history_id, day
    FROM timed ANTI JOIN emails USING (msg_id)
    WHERE change_type = 'messageAdded'
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY history_id) = 1
), states AS (
    WITH emails AS (
        SELECT today || msg_id AS msg_id, label_ids, history_id, today
        FROM starts JOIN days ON day <= today
    ), history_records AS (
        SELECT today || msg_id AS msg_id, label_ids, history_id, change_type
        FROM timed JOIN days ON day <= today
    )
    SELECT today, count(*) AS inbox, count_if('UNREAD' IN string_split(label_ids, ',')) AS unread
    FROM $apply_history
    WHERE 'INBOX' IN string_split(label_ids, ',')
    GROUP BY today
), readings AS (
    SELECT closing.day AS today, count(*) AS n, list(held_micros ORDER BY held_micros) AS times
    FROM (WITH history_records AS (FROM timed) SELECT * FROM $label_intervals)
    JOIN timed AS opening ON opening.history_id = opened_history_id
    JOIN timed AS closing ON closing.history_id = closed_history_id
    WHERE label_id = 'UNREAD'
        AND opening.change_type = 'messageAdded' AND closing.change_type = 'labelRemoved'
    GROUP BY ALL
)
SELECT today::TEXT AS date, coalesce(inbox, 0) AS num_inbox, coalesce(unread, 0) AS num_unread,
    coalesce(n, 0) AS num_read, times[(n + 1) // 2] AS median_read_micros
FROM days LEFT JOIN states USING (today) LEFT JOIN readings USING (today)
