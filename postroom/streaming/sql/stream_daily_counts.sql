SELECT strftime(epoch_ms(date_ts // 1000 * 1000), '%Y-%m-%d') AS date, count(*) AS num_emails
FROM $first_arrivals
GROUP BY ALL
