-- Ids in an older full snapshot of a replicated table but absent from its newest one.
WITH msg AS (
    SELECT topic, TRY_CAST(decode(key) AS BIGINT) AS id, CAST(timezone('UTC', "timestamp") AS DATE) AS day
    FROM purge_log WHERE topic NOT IN ('ops.categories', 'ops.user-fav', 'ops.user-like')
), snapshot AS (
    SELECT topic, day, lead(day) OVER (PARTITION BY topic ORDER BY day) AS next_day FROM (SELECT DISTINCT topic, day FROM msg)
), seen AS (
    SELECT topic, id, max(day) AS last_seen FROM msg WHERE id IS NOT NULL GROUP BY ALL
)
SELECT replace(substr(topic, 5), '-', '_') AS table_name, id, last_seen, next_day AS missing_since
FROM seen JOIN snapshot USING (topic) WHERE day = last_seen AND next_day IS NOT NULL
