SELECT msg_id, (date_ts // 1000 - 180 * 86400) * 1000 AS cutoff_ms FROM emails
