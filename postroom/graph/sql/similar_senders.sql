WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY from_addr) AS size
    FROM (SELECT DISTINCT from_addr, mailbox FROM $deliveries WHERE from_addr != '')
    QUALIFY size >= 5
)
SELECT a.from_addr AS sender_a, b.from_addr AS sender_b, count(*) AS num_shared,
    num_shared / (a.size + b.size - num_shared) AS similarity
FROM members AS a JOIN members AS b ON a.mailbox = b.mailbox AND a.from_addr < b.from_addr
GROUP BY a.from_addr, b.from_addr, a.size, b.size
HAVING similarity >= 0.5
