-- Messages of the keyless topics on the latest UTC date each topic has a message.
WITH m AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM table_log
    WHERE topic IN ('ops.categories', 'ops.user-fav', 'ops.user-like')
), last AS (SELECT topic, max(d) AS d FROM m GROUP BY topic)
SELECT CASE topic WHEN 'ops.watchings' THEN 'watchings' WHEN 'ops.users' THEN 'users' WHEN 'ops.profiles' THEN 'profiles' WHEN 'ops.contents' THEN 'contents' WHEN 'ops.subscriptions' THEN 'subscriptions' WHEN 'ops.user-subscriptions' THEN 'user_subscriptions' WHEN 'ops.programs' THEN 'programs' WHEN 'ops.categories' THEN 'categories' WHEN 'ops.user-fav' THEN 'user_fav' WHEN 'ops.user-like' THEN 'user_like' END AS table_name, "partition" AS kafka_partition, "offset" AS kafka_offset,
       TRY_CAST(decode(key) AS BIGINT) AS position, decode(value) AS raw_json
FROM m JOIN last USING (topic, d)
