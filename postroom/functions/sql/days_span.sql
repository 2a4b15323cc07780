SELECT msg_thread_id, printf('%d.%02d', hundredths // 100, hundredths % 100) AS days_span
FROM (
    SELECT msg_thread_id, coalesce(max(date_ts) - min(date_ts) + 432000, 0) // 864000 AS hundredths
    FROM emails
    GROUP BY ALL
)
