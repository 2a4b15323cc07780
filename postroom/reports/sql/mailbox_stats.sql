WITH delivered AS (SELECT * FROM $deliveries),
totals AS (
    SELECT mailbox, count(DISTINCT msg_id) AS num_emails,
        count(DISTINCT msg_id) FILTER ('UNREAD' IN labels) AS num_unread,
        count(DISTINCT msg_id) FILTER ('SPAM' IN labels) AS num_spam,
        count(DISTINCT address) FILTER (contains(address, '+')) AS num_aliases
    FROM delivered
    GROUP BY mailbox
), busiest AS (
    SELECT mailbox, from_addr AS top_sender
    FROM delivered
    WHERE from_addr != ''
    GROUP BY mailbox, from_addr
    QUALIFY row_number() OVER (
        PARTITION BY mailbox ORDER BY count(DISTINCT msg_id) DESC, from_addr
    ) = 1
)
SELECT * FROM totals LEFT JOIN busiest USING (mailbox)
