SELECT
    CAST(3 - bit_count(grouping(from_2ld, from_host, from_addr)) AS INTEGER) AS depth,
    from_2ld,
    from_host,
    from_addr,
    count(*) AS num_emails,
    count(DISTINCT from_addr) AS num_senders,
    count(DISTINCT msg_thread_id) AS num_threads,
    CAST(coalesce(sum(size_est), 0) AS BIGINT) AS total_size
FROM $enrich_addresses
GROUP BY ROLLUP (from_2ld, from_host, from_addr)
