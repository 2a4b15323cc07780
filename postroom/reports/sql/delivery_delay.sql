WITH split AS (
    SELECT msg_id, fetch_id, regexp_extract(
        regexp_replace(date_header, '[\s\v]+', ' ', 'g'),
        '^ ?(?:[[:alpha:]]{3}, )?(\d\d? [[:alpha:]]{3} \d{4} \d\d:\d\d:\d\d)'
            || ' (?:([+-])(\d\d)([0-5]\d)|(?i:gmt))(?: \([^()]*\))? ?$',
        ['wall_clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM $first_headers
)
SELECT
    msg_id,
    epoch_ms(TRY(strptime(part.wall_clock, '%d %b %Y %H:%M:%S'))) - coalesce(
        if(part.sign = '-', -60000, 60000)
            * (TRY_CAST(part.hours AS BIGINT) * 60 + TRY_CAST(part.minutes AS BIGINT)),
        0
    ) AS header_ts,
    internal_date AS date_ts,
    date_ts - header_ts AS delay_ms
FROM split JOIN $to_long USING (fetch_id)
