WITH activity AS (
    SELECT from_addr, day, count(*) AS n, min(day) OVER (PARTITION BY from_addr) AS first_day
    FROM $mail_facts
    WHERE day IS NOT NULL
    GROUP BY from_addr, day
)
SELECT strftime(today, '%Y-%m-%d') AS date, CAST(sum(n) AS BIGINT) AS num_emails,
    count(DISTINCT from_addr) AS num_senders, count(*) FILTER (first_day = today) AS num_new_senders
FROM (SELECT DISTINCT day AS today FROM activity)
JOIN activity ON day BETWEEN today - 179 AND today
GROUP BY today
