-- Messages whose value differs from the previous message of the same table and row id.
WITH m AS (
    SELECT CASE topic WHEN 'ops.watchings' THEN 'watchings' WHEN 'ops.users' THEN 'users' WHEN 'ops.profiles' THEN 'profiles' WHEN 'ops.contents' THEN 'contents' WHEN 'ops.subscriptions' THEN 'subscriptions' WHEN 'ops.user-subscriptions' THEN 'user_subscriptions' WHEN 'ops.programs' THEN 'programs' WHEN 'ops.categories' THEN 'categories' WHEN 'ops.user-fav' THEN 'user_fav' WHEN 'ops.user-like' THEN 'user_like' END AS table_name,
           TRY_CAST(decode(key) AS BIGINT) AS id, value, "timestamp", "partition", "offset"
    FROM table_log WHERE topic IN ('ops.watchings', 'ops.users', 'ops.profiles', 'ops.contents', 'ops.subscriptions', 'ops.user-subscriptions', 'ops.programs')
), l AS (
    SELECT *, lag(value) OVER w AS prev_value, lag("partition") OVER w AS previous_partition,
           lag("offset") OVER w AS previous_offset
    FROM m WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY table_name, id ORDER BY "timestamp", "partition", "offset")
)
SELECT table_name, id, "timestamp" AS kafka_timestamp, "partition" AS kafka_partition,
       "offset" AS kafka_offset, previous_partition, previous_offset
FROM l WHERE previous_offset IS NOT NULL AND value IS DISTINCT FROM prev_value
