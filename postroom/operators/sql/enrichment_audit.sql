WITH versions AS (
    SELECT *, false AS fresh FROM emails
    UNION ALL
    SELECT *, true FROM $enrich_addresses
), cells AS (
    SELECT msg_id, fresh, header, raw, addresses || ' ' || hosts || ' ' || domains AS derived
    FROM versions UNPIVOT INCLUDE NULLS ((raw, addresses, hosts, domains) FOR header IN (
        (raw_from, from_addr, from_host, from_2ld) AS 'from',
        (raw_to, to_addr, to_host, to_2ld) AS 'to',
        (raw_cc, cc, cc_host, cc_2ld) AS 'cc',
        (raw_bcc, bcc, bcc_host, bcc_2ld) AS 'bcc',
        (raw_delivered_to, delivered_to, delivered_to_host, delivered_to_2ld) AS 'delivered_to',
        (raw_reply_to, reply_to, reply_to_host, reply_to_2ld) AS 'reply_to'
    ))
)
SELECT
    header,
    count(*) FILTER (stored.raw != '') AS num_present,
    count(*) FILTER (stored.raw != '' AND computed.derived = '  ') AS num_discarded,
    count(*) FILTER (stored.derived != computed.derived AND stored.derived = '  ') AS num_pending,
    count(*) FILTER (stored.derived NOT IN (computed.derived, '  ')) AS num_wrong
FROM cells AS stored JOIN cells AS computed USING (msg_id, header)
WHERE computed.fresh AND NOT stored.fresh
GROUP BY header
