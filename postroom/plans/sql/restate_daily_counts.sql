SELECT
    strftime(epoch_ms(date_ts // 1000 * 1000), '%Y-%m-%d') AS date,
    count(*) FILTER (NOT added) AS old_count,
    count(*) FILTER (added) AS num_added,
    count(*) AS new_count
FROM (SELECT date_ts, false AS added FROM emails UNION ALL SELECT date_ts, true FROM $append_emails)
GROUP BY 1
HAVING num_added > 0
