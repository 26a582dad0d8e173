-- Newest message per id-keyed replicated table and row id, with the number of messages.
WITH m AS (
    SELECT CASE topic WHEN 'ops.watchings' THEN 'watchings' WHEN 'ops.users' THEN 'users' WHEN 'ops.profiles' THEN 'profiles' WHEN 'ops.contents' THEN 'contents' WHEN 'ops.subscriptions' THEN 'subscriptions' WHEN 'ops.user-subscriptions' THEN 'user_subscriptions' WHEN 'ops.programs' THEN 'programs' WHEN 'ops.categories' THEN 'categories' WHEN 'ops.user-fav' THEN 'user_fav' WHEN 'ops.user-like' THEN 'user_like' END AS table_name,
           TRY_CAST(decode(key) AS BIGINT) AS id, decode(value) AS raw_json,
           "timestamp", "partition", "offset"
    FROM table_log WHERE topic IN ('ops.watchings', 'ops.users', 'ops.profiles', 'ops.contents', 'ops.subscriptions', 'ops.user-subscriptions', 'ops.programs')
), r AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
           count(*) OVER (PARTITION BY table_name, id) AS versions
    FROM m WHERE id IS NOT NULL
)
SELECT table_name, id, raw_json, "timestamp" AS kafka_timestamp, "partition" AS kafka_partition,
       "offset" AS kafka_offset, CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1
