WITH named AS (
    SELECT DISTINCT history_id, changed_at, msg_id, change_type, unnest(label_ids) AS label_id
    FROM history_records
    WHERE change_type IN ('messageAdded', 'labelAdded', 'labelRemoved')
), events AS (
    SELECT msg_id, label_id, history_id, changed_at, change_type != 'labelRemoved' AS carried
    FROM named
    UNION
    SELECT named.msg_id, label_id, deletion.history_id, deletion.changed_at, false
    FROM named JOIN history_records AS deletion USING (msg_id)
    WHERE deletion.change_type = 'messageDeleted'
), switches AS (
    SELECT *
    FROM events
    WHERE msg_id IS NOT NULL AND label_id IS NOT NULL
    WINDOW w AS (PARTITION BY msg_id, label_id ORDER BY history_id)
    QUALIFY carried != lag(carried, 1, false) OVER w
)
SELECT msg_id, label_id, history_id AS opened_history_id,
    lead(history_id) OVER w AS closed_history_id,
    epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at) AS held_micros
FROM switches
WINDOW w AS (PARTITION BY msg_id, label_id ORDER BY history_id)
QUALIFY carried
