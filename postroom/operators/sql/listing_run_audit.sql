WITH parsed AS (
    SELECT DISTINCT page_id, run_id, page_token, json(CASE WHEN json_valid(doc) THEN doc END) AS doc
    FROM listing_pages
), checked AS (
    SELECT
        *,
        coalesce(json_type(doc) = 'OBJECT' AND (doc ->> '$.error') IS NULL, false) AS readable,
        coalesce(doc ->> '$.nextPageToken', '') AS next_token
    FROM parsed
), linked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM listing_pages AS other
        WHERE other.run_id = checked.run_id AND other.page_token = checked.next_token
    ) AS followed
    FROM checked
)
SELECT
    run_id,
    count(*) AS num_pages,
    count(*) FILTER (NOT readable) AS num_unreadable,
    count(*) FILTER (readable AND next_token != '' AND NOT followed) AS num_dangling,
    bool_or(coalesce(page_token, '') = '') AND bool_or(readable AND next_token = '')
        AND num_unreadable = 0 AND num_dangling = 0 AS complete
FROM linked
GROUP BY run_id
