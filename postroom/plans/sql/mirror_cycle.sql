WITH synced AS (SELECT * FROM $sync_messages ANTI JOIN removed USING (msg_id)),
changed AS (WITH emails AS (FROM synced) SELECT * FROM $apply_history)
SELECT *, false AS is_removed FROM changed
UNION ALL
SELECT *, true FROM synced ANTI JOIN changed USING (msg_id)
