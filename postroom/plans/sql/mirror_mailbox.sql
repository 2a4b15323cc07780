WITH early_batches AS (
    FROM batch_responses WHERE epoch_us(landed_at) < epoch_us(TIMESTAMP '2024-07-08')
), early_records AS (
    FROM history_records WHERE epoch_us(changed_at) < epoch_us(TIMESTAMP '2024-07-08')
), first_cycle AS (
    WITH batch_responses AS (FROM early_batches),
    history_records AS (FROM early_records),
    removed AS (SELECT '' AS msg_id WHERE false)
    SELECT * FROM $mirror_cycle
), mail AS (
    WITH emails AS (SELECT * EXCLUDE (is_removed) FROM first_cycle WHERE NOT is_removed),
    removed AS (SELECT msg_id FROM first_cycle WHERE is_removed)
    SELECT * EXCLUDE (is_removed) FROM $mirror_cycle WHERE NOT is_removed
)
SELECT * FROM $enriched_mail
