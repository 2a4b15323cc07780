WITH links AS (SELECT * FROM $directed_links)
SELECT forth.sender AS address_a, forth.recipient AS address_b, forth.weight AS a_to_b,
    back.weight AS b_to_a, greatest(forth.last_date_ts, back.last_date_ts) AS last_date_ts
FROM links AS forth
JOIN links AS back ON forth.sender = back.recipient AND forth.recipient = back.sender
WHERE forth.sender < forth.recipient
