WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY from_addr ORDER BY day) AS gap
    FROM (SELECT DISTINCT from_addr, day FROM $mail_facts WHERE day IS NOT NULL AND from_addr != '')
)
SELECT from_addr, count(*) AS num_days,
    list_sort(list(gap), 'ASC', 'NULLS LAST')[(count(gap) + 1) // 2] AS median_gap_days,
    max(gap) AS max_gap_days, DATE '2024-07-01' - max(day) AS days_silent
FROM gaps
GROUP BY from_addr
HAVING num_days >= 3
