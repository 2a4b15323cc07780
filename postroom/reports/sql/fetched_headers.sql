-- Each header of each message as last fetched, with its name in lower case.
SELECT msg_id, pos, header.name AS spelling, header.value AS value,
    translate(header.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS header_name
FROM (
    SELECT msg_id, unnest(payload.headers) AS header, unnest(range(len(payload.headers))) AS pos
    FROM $latest_fetches
)
