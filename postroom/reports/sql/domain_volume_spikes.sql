WITH volumes AS (
    SELECT from_2ld, day, count(*) AS n
    FROM $mail_facts
    WHERE day IS NOT NULL AND from_2ld != ''
    GROUP BY ALL
)
SELECT this.from_2ld, strftime(this.day, '%Y-%m-%d') AS date, this.n AS num_emails,
    CAST(coalesce(sum(earlier.n), 0) AS BIGINT) AS previous_28d
FROM volumes AS this
LEFT JOIN volumes AS earlier
    ON earlier.from_2ld = this.from_2ld AND earlier.day BETWEEN this.day - 28 AND this.day - 1
GROUP BY this.from_2ld, this.day, this.n
HAVING num_emails >= 5 AND 28 * num_emails >= 5 * previous_28d
