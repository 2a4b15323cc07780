WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY num_emails DESC, from_2ld) AS place
    FROM (
        SELECT date_trunc('month', day) AS month, from_2ld, count(*) AS num_emails
        FROM $mail_facts
        WHERE day IS NOT NULL
        GROUP BY ALL
    )
)
SELECT strftime(this.month, '%Y-%m') AS mail_month, this.place, this.from_2ld, this.num_emails,
    earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.from_2ld = this.from_2ld AND earlier.month + INTERVAL 1 MONTH = this.month
WHERE this.place <= 10
