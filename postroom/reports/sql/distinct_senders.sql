SELECT from_2ld, count(DISTINCT from_addr) AS num_senders FROM $enrich_addresses GROUP BY ALL
