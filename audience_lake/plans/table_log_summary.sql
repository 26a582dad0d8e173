-- Per replicated table: messages, distinct keys, first/last message time, active UTC days.
WITH m AS (SELECT CASE topic WHEN 'ops.watchings' THEN 'watchings' WHEN 'ops.users' THEN 'users' WHEN 'ops.profiles' THEN 'profiles' WHEN 'ops.contents' THEN 'contents' WHEN 'ops.subscriptions' THEN 'subscriptions' WHEN 'ops.user-subscriptions' THEN 'user_subscriptions' WHEN 'ops.programs' THEN 'programs' WHEN 'ops.categories' THEN 'categories' WHEN 'ops.user-fav' THEN 'user_fav' WHEN 'ops.user-like' THEN 'user_like' END AS table_name, * FROM table_log)
SELECT table_name, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT decode(key)) AS BIGINT) AS distinct_keys,
       min("timestamp") AS first_at, max("timestamp") AS last_at,
       CAST(count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS BIGINT) AS active_days
FROM m WHERE table_name IS NOT NULL
GROUP BY table_name
