WITH RECURSIVE edges AS (
    SELECT unnest([address_a, address_b]) AS address, unnest([address_b, address_a]) AS contact
    FROM $mutual_contacts
), reachable (address, origin) AS (
    SELECT address, address FROM edges
    UNION
    SELECT contact, origin FROM reachable JOIN edges USING (address) WHERE origin < contact
)
SELECT address, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    num_contacts
FROM (SELECT address, min(origin) AS component_id FROM reachable GROUP BY address)
JOIN (SELECT address, count(*) AS num_contacts FROM edges GROUP BY address) USING (address)
