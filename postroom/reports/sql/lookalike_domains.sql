WITH counts AS (
    SELECT name, count(DISTINCT msg_id) AS n
    FROM (SELECT msg_id, unnest(string_split(from_2ld, ',')) AS name FROM $enrich_addresses)
    WHERE regexp_matches(name, '^\D')
    GROUP BY name
)
SELECT known.name AS known_domain, other.name AS lookalike, known.n AS known_count,
    other.n AS lookalike_count
FROM counts AS known
JOIN counts AS other ON other.n < known.n AND levenshtein(known.name, other.name) = 1
WHERE known.n >= 10
