-- Rows per operational table with ok/empty status and the total over the five tables.
WITH c AS (
    SELECT 'watchings' AS table_name, count(*) AS rows FROM watchings
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'user_subscriptions', count(*) FROM user_subscriptions
    UNION ALL SELECT 'contents', count(*) FROM contents
    UNION ALL SELECT 'programs', count(*) FROM programs
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN 'ok' ELSE 'empty' END AS status,
       CAST(sum(rows) OVER () AS BIGINT) AS total_rows
FROM c
