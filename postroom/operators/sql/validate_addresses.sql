WITH mail AS (SELECT * FROM emails)
SELECT msg_id, header, raw_value FROM $header_addresses WHERE raw_value != '' AND addresses = []
