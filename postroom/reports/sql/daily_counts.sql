SELECT count(*) AS num_emails, date
FROM $utc_date
GROUP BY ALL
ORDER BY date DESC NULLS LAST
