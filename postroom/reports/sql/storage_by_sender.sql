WITH totals AS (
    SELECT from_addr, count(*) AS num_emails,
        CAST(sum(coalesce(size_est, 0)) AS BIGINT) AS total_size
    FROM $enrich_addresses
    GROUP BY from_addr
)
SELECT from_addr, row_number() OVER w AS place, num_emails, total_size,
    CAST(sum(total_size) OVER w AS BIGINT) AS running_size,
    running_size / nullif(sum(total_size) OVER (), 0) AS running_share
FROM totals
WINDOW w AS (ORDER BY total_size DESC, from_addr)
