SELECT label_id, n AS num_intervals, sorted[(n + 1) // 2] AS median_micros,
    sorted[(9 * n + 9) // 10] AS p90_micros, sorted[n] AS max_micros
FROM (
    SELECT label_id, count(*) AS n, list_sort(list(held_micros)) AS sorted
    FROM $label_intervals
    WHERE held_micros >= 0
    GROUP BY label_id
)
