WITH synced AS (SELECT * FROM $sync_messages),
upserted AS (WITH emails AS (FROM synced) SELECT * FROM $upsert_emails)
SELECT * FROM (WITH emails AS (FROM upserted) SELECT * FROM $apply_history)
