WITH mail AS (SELECT * FROM emails)
SELECT msg_id, header, CAST(unnest(range(len(addresses))) AS INTEGER) AS pos,
    unnest(addresses) AS address
FROM $header_addresses
