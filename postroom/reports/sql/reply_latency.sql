WITH replies AS (
    SELECT from_addr, date_ts - lag(date_ts) OVER w AS latency
    FROM $enrich_addresses
    WHERE msg_thread_id IS NOT NULL AND date_ts IS NOT NULL AND from_addr != ''
    WINDOW w AS (PARTITION BY msg_thread_id ORDER BY date_ts, msg_id)
    QUALIFY from_addr != lag(from_addr) OVER w
)
SELECT from_addr, n AS num_replies, sorted[(n + 1) // 2] AS median_ms,
    sorted[(9 * n + 9) // 10] AS p90_ms, sorted[n] AS max_ms
FROM (SELECT from_addr, count(*) AS n, list_sort(list(latency)) AS sorted FROM replies GROUP BY 1)
