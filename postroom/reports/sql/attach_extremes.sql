SELECT *
FROM (SELECT msg_id, from_2ld, date_ts FROM $enrich_addresses) JOIN $key_extremes USING (from_2ld)
