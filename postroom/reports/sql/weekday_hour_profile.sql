SELECT
    CAST(slot // 24 + 1 AS INTEGER) AS day_of_week,
    CAST(slot % 24 AS INTEGER) AS hour_of_day,
    count(*) FILTER ('SENT' IN labels) AS num_sent,
    count(*) FILTER (NOT list_has_any(labels, ['SENT', 'DRAFT'])) AS num_received
FROM range(168) AS week (slot)
LEFT JOIN $mail_facts ON slot = (isodow(utc_time) - 1) * 24 + hour(utc_time)
GROUP BY slot
