SELECT msg_id, strftime(epoch_ms(date_ts // 1000 * 1000), '%Y-%m-%d') AS date FROM emails
