-- The 50,000 smallest ids of each operational table.
SELECT table_name, id FROM (
    SELECT 'watchings' AS table_name, id, row_number() OVER (ORDER BY id) AS rn FROM watchings
    UNION ALL SELECT 'users', id, row_number() OVER (ORDER BY id) FROM users
    UNION ALL SELECT 'user_subscriptions', id, row_number() OVER (ORDER BY id) FROM user_subscriptions
    UNION ALL SELECT 'contents', id, row_number() OVER (ORDER BY id) FROM contents
    UNION ALL SELECT 'programs', id, row_number() OVER (ORDER BY id) FROM programs
) WHERE rn <= 50000
