WITH counts AS (SELECT CAST(date AS DATE) AS day, num_emails AS n FROM $daily_counts),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM counts
)
SELECT
    strftime(day, '%Y-%m-%d') AS date,
    coalesce(n, 0) AS num_emails,
    sum(num_emails) OVER (ORDER BY day ROWS 6 PRECEDING) / 7 AS mean_7d,
    CAST(sum(num_emails) OVER (ORDER BY day) AS BIGINT) AS running_total
FROM calendar LEFT JOIN counts USING (day)
