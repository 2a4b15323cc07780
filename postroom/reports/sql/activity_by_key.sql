-- Volume, senders, and first and last message for each report_key of `keyed`.
WITH grouped AS (
    SELECT
        report_key,
        count(*) AS num_emails,
        count(DISTINCT from_addr) AS num_senders,
        max(date_ts) AS latest,
        min(date_ts) AS earliest,
        coalesce(latest - earliest + 432000, 0) // 864000 AS hundredths,
        first(raw_subject ORDER BY date_ts DESC, msg_id) FILTER (date_ts IS NOT NULL)
            AS last_raw_subject,
        first(raw_subject ORDER BY date_ts, msg_id) FILTER (date_ts IS NOT NULL)
            AS first_raw_subject
    FROM keyed
    GROUP BY report_key
)
SELECT
    num_emails,
    num_senders,
    report_key,
    strftime(epoch_ms(latest // 1000 * 1000), '%Y-%m-%d %H:%M:%S') AS last_email_date,
    strftime(epoch_ms(earliest // 1000 * 1000), '%Y-%m-%d %H:%M:%S') AS first_email_date,
    printf('%d.%02d', hundredths // 100, hundredths % 100) AS days_span,
    last_raw_subject,
    first_raw_subject
FROM grouped
