WITH received AS (
    SELECT from_addr, list_distinct(string_split(label_ids, ',')) AS labels,
        coalesce(date_ts < 1704240000000, false) AS earlier
    FROM $enrich_addresses
    WHERE from_addr != '' AND NOT contains(from_addr, ',') AND NOT labels && ['SENT', 'DRAFT']
)
SELECT from_addr, label_id, label_name,
    count_if(earlier) AS num_earlier,
    count_if(earlier AND label_id IN labels) AS num_earlier_labelled,
    count_if(NOT earlier) AS num_later,
    count_if(NOT earlier AND label_id IN labels) AS num_later_labelled
FROM received, mail_labels
WHERE label_type = 'user' AND label_id != ''
GROUP BY from_addr, label_id, label_name
HAVING num_earlier_labelled >= 5 AND 100 * num_earlier_labelled >= 70 * num_earlier
