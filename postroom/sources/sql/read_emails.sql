SELECT * FROM emails WHERE false
UNION ALL BY NAME
SELECT * FROM emails_v1
