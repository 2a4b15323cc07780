SELECT
    from_2ld,
    translate(raw_subject, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        .regexp_replace('[\s\v]+', ' ', 'g')
        .regexp_replace('^ | $', '', 'g')
        .regexp_replace('^((re|fw|fwd): ?)+', '')
        .regexp_replace('\d+', '#', 'g') AS template,
    count(*) AS num_emails,
    count(DISTINCT raw_subject) AS num_subjects
FROM $enrich_addresses
WHERE raw_subject IS NOT NULL
GROUP BY 1, 2
HAVING num_emails >= 2
