WITH newer AS (SELECT * FROM $sync_messages), older AS (SELECT * FROM $sync_threads)
SELECT 1 AS plan_no, * FROM $fetch_plan
UNION ALL
SELECT 2, * FROM (WITH emails AS (FROM newer), emails_v1 AS (FROM older) SELECT * FROM $fetch_plan)
