-- Rows created on 2025-12-30 (UTC) in watchings, contents and users.
SELECT 'watchings' AS table_name, id, created_at FROM watchings
WHERE timezone('UTC', created_at) >= TIMESTAMP '2025-12-30 00:00:00' AND timezone('UTC', created_at) < TIMESTAMP '2025-12-31 00:00:00'
UNION ALL
SELECT 'contents', id, created_at FROM contents
WHERE timezone('UTC', created_at) >= TIMESTAMP '2025-12-30 00:00:00' AND timezone('UTC', created_at) < TIMESTAMP '2025-12-31 00:00:00'
UNION ALL
SELECT 'users', id, created_at FROM users
WHERE timezone('UTC', created_at) >= TIMESTAMP '2025-12-30 00:00:00' AND timezone('UTC', created_at) < TIMESTAMP '2025-12-31 00:00:00'
