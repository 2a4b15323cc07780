WITH pauses AS (
    SELECT from_addr, date_ts, date_ts - lag(date_ts) OVER w AS pause
    FROM $first_arrivals
    WHERE date_ts IS NOT NULL AND from_addr != ''
    WINDOW w AS (PARTITION BY from_addr ORDER BY date_ts)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER w AS burst
    FROM pauses
    WINDOW w AS (PARTITION BY from_addr ORDER BY date_ts)
)
SELECT from_addr, min(date_ts) AS first_date_ts, max(date_ts) AS last_date_ts,
    count(*) AS num_emails
FROM numbered
GROUP BY from_addr, burst
HAVING num_emails >= 3
