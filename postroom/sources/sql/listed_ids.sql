-- Every id on every readable listing page, with its position.
WITH readable AS (
    SELECT DISTINCT page_id, run_id, kind, landed_at,
        json(CASE WHEN json_valid(doc) THEN doc END) AS doc
    FROM listing_pages
), arrays AS (
    SELECT *, CASE kind
        WHEN 'messages' THEN doc -> '$.messages[*]'
        WHEN 'threads' THEN doc -> '$.threads[*]'
    END AS entries
    FROM readable
), unnested AS (
    SELECT page_id, run_id, kind, landed_at, unnest(range(len(entries))) AS pos,
        unnest(entries) ->> '$.id' AS listed_id
    FROM arrays
)
SELECT * FROM unnested WHERE listed_id != ''
