WITH mail AS (
    SELECT *, if(msg_id IN (SELECT msg_id FROM emails_v1), 'both', 'v2') AS found_in FROM emails
    UNION ALL BY NAME
    SELECT *, 'v1' AS found_in FROM emails_v1 ANTI JOIN emails USING (msg_id)
)
SELECT * FROM $enriched_mail
