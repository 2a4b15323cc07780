WITH dated AS (
    SELECT from_addr, day, date_trunc('month', min(day) OVER (PARTITION BY from_addr)) AS cohort
    FROM $mail_facts
    WHERE day IS NOT NULL AND from_addr != ''
), sizes AS (
    SELECT cohort, count(DISTINCT from_addr) AS cohort_size FROM dated GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    CAST(date_diff('month', cohort, day) AS INTEGER) AS months_later,
    count(DISTINCT from_addr) AS num_active, cohort_size
FROM dated JOIN sizes USING (cohort)
GROUP BY ALL
