WITH mail AS (SELECT * FROM $refetched_rows),
offers AS (
    SELECT
        msg_id,
        first(value ORDER BY pos) AS offer,
        regexp_extract(offer, '<(https?:[^<>]+)>', 1, 'i') AS web,
        regexp_extract(offer, '<(mailto:[^<>]+)>', 1, 'i') AS mailto
    FROM $fetched_headers
    WHERE header_name = 'list-unsubscribe'
    GROUP BY msg_id
)
SELECT
    from_addr,
    count(offer) AS num_offers,
    first(web ORDER BY date_ts DESC NULLS LAST, msg_id DESC) FILTER (web != '') AS web_link,
    first(mailto ORDER BY date_ts DESC NULLS LAST, msg_id DESC) FILTER (mailto != '') AS mail_link
FROM $enriched_mail JOIN offers USING (msg_id)
WHERE regexp_full_match(from_addr, '[^,]+')
    AND NOT list_contains(string_split(label_ids, ','), 'SPAM')
GROUP BY from_addr
HAVING coalesce(web_link, mail_link) IS NOT NULL
