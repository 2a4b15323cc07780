SELECT * REPLACE (coalesce(thread_id, '') AS thread_id, '' AS subject) FROM $export_projection
