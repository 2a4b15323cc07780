-- The rows of `mail`, unique in msg_id, with the 18 derived columns computed afresh.
WITH with_hosts AS (
    SELECT *, [split_part(address, '@', 2) FOR address IN addresses] AS hosts
    FROM $header_addresses
), with_domains AS (
    SELECT *, [
        if(regexp_matches(h, '^(\d{1,3}\.){3}\d'), h, regexp_extract(h, '([^.]+\.)?[^.]+$'))
        FOR h IN hosts
    ] AS domains
    FROM with_hosts
), parsed AS (
    SELECT msg_id, map(list(header), list([
        array_to_string(addresses, ','), array_to_string(hosts, ','), array_to_string(domains, ',')
    ])) AS lists
    FROM with_domains
    GROUP BY msg_id
)
SELECT mail.* REPLACE (
    coalesce(lists['from'][1], '') AS from_addr,
    coalesce(lists['from'][2], '') AS from_host,
    coalesce(lists['from'][3], '') AS from_2ld,
    coalesce(lists['to'][1], '') AS to_addr,
    coalesce(lists['to'][2], '') AS to_host,
    coalesce(lists['to'][3], '') AS to_2ld,
    coalesce(lists['cc'][1], '') AS cc,
    coalesce(lists['cc'][2], '') AS cc_host,
    coalesce(lists['cc'][3], '') AS cc_2ld,
    coalesce(lists['bcc'][1], '') AS bcc,
    coalesce(lists['bcc'][2], '') AS bcc_host,
    coalesce(lists['bcc'][3], '') AS bcc_2ld,
    coalesce(lists['delivered_to'][1], '') AS delivered_to,
    coalesce(lists['delivered_to'][2], '') AS delivered_to_host,
    coalesce(lists['delivered_to'][3], '') AS delivered_to_2ld,
    coalesce(lists['reply_to'][1], '') AS reply_to,
    coalesce(lists['reply_to'][2], '') AS reply_to_host,
    coalesce(lists['reply_to'][3], '') AS reply_to_2ld
)
FROM mail LEFT JOIN parsed ON mail.msg_id = parsed.msg_id
