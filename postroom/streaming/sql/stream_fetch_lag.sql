SELECT DISTINCT page_id, batch_id, msg_id, page.run_id,
    epoch_us(part.landed_at) - epoch_us(page.landed_at) AS lag_micros
FROM $listed_ids AS page
JOIN $batch_parts AS part ON listed_id = msg_id AND page.run_id = part.run_id
WHERE kind = 'messages' AND outcome = 'accepted' AND lag_micros BETWEEN 0 AND 3600000000
