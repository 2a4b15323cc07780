SELECT kind, listed_id, count(DISTINCT page_id) AS num_pages, min(page_id) AS first_page_id
FROM $listed_ids
GROUP BY ALL
