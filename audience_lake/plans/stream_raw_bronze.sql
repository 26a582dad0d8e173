-- Every replication message as a raw Bronze row: JSON text, lineage and table name; processing-time columns are the time of the query.
SELECT decode(value) AS raw_json, decode(key) AS kafka_key, "timestamp" AS kafka_timestamp,
       "partition" AS kafka_partition, "offset" AS kafka_offset, now() AS ingested_at, CASE topic WHEN 'ops.watchings' THEN 'watchings' WHEN 'ops.users' THEN 'users' WHEN 'ops.profiles' THEN 'profiles' WHEN 'ops.contents' THEN 'contents' WHEN 'ops.subscriptions' THEN 'subscriptions' WHEN 'ops.user-subscriptions' THEN 'user_subscriptions' WHEN 'ops.programs' THEN 'programs' WHEN 'ops.categories' THEN 'categories' WHEN 'ops.user-fav' THEN 'user_fav' WHEN 'ops.user-like' THEN 'user_like' END AS table_name,
       CAST(year(timezone('UTC', now())) AS INTEGER) AS year,
       CAST(month(timezone('UTC', now())) AS INTEGER) AS month,
       CAST(day(timezone('UTC', now())) AS INTEGER) AS day
FROM table_log
WHERE CASE topic WHEN 'ops.watchings' THEN 'watchings' WHEN 'ops.users' THEN 'users' WHEN 'ops.profiles' THEN 'profiles' WHEN 'ops.contents' THEN 'contents' WHEN 'ops.subscriptions' THEN 'subscriptions' WHEN 'ops.user-subscriptions' THEN 'user_subscriptions' WHEN 'ops.programs' THEN 'programs' WHEN 'ops.categories' THEN 'categories' WHEN 'ops.user-fav' THEN 'user_fav' WHEN 'ops.user-like' THEN 'user_like' END IS NOT NULL
