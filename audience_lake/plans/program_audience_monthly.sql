-- Monthly audience of each programme, viewings without a known one together.
WITH seen AS (
    SELECT strftime(timezone('UTC', w.started_at), '%Y-%m') AS month, p.id AS program_id, p.title, w.user_id, w.watched_sec
    FROM watchings w LEFT JOIN contents c ON c.id = w.content_id LEFT JOIN programs p ON p.id = c.program_id
), grouped AS (
    SELECT month, program_id, any_value(title) AS title, count(*) AS views, count(DISTINCT user_id) AS viewers, CAST(sum(watched_sec) AS BIGINT) AS sec
    FROM seen GROUP BY month, program_id
)
SELECT month, program_id, title, views, viewers, sec / 3600.0 AS watch_hours,
       CAST(row_number() OVER (PARTITION BY month ORDER BY sec DESC, program_id NULLS LAST) AS INTEGER) AS rank
FROM grouped
