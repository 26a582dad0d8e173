-- Months that each of three scheduled runs handles: those not landed, nor handled by an earlier run after their end.
WITH run AS (
    SELECT unnest([TIMESTAMP '2025-11-30 12:00:00', TIMESTAMP '2025-12-31 12:00:00', TIMESTAMP '2026-01-31 12:00:00']) AS run_at
), cal AS (
    SELECT CAST(m AS TIMESTAMP) AS first_day, strftime(m, '%Y-%m') AS period FROM range(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) t(m)
), landed AS (
    SELECT replace(replace(substr(path, length('s3a://audience-lake/recovery/stats/') + 1), 'stats_', ''), '.json', '') AS period
    FROM lake_listing
    WHERE starts_with(path, 's3a://audience-lake/recovery/stats/')
      AND strpos(substr(path, length('s3a://audience-lake/recovery/stats/') + 1), '/') = 0
      AND ends_with(path, '.json')
), handled AS (
    SELECT run_at, period, first_day FROM run JOIN cal ON first_day <= run_at
    WHERE period NOT IN (SELECT period FROM landed)
      AND NOT EXISTS (SELECT 1 FROM run earlier WHERE earlier.run_at < run.run_at AND earlier.run_at >= first_day + INTERVAL 1 MONTH)
)
SELECT timezone('UTC', run_at) AS run_at, period, CAST(count(w.id) AS BIGINT) AS rows,
       CASE WHEN count(w.id) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM handled LEFT JOIN watchings w
  ON timezone('UTC', w.created_at) >= first_day AND timezone('UTC', w.created_at) < first_day + INTERVAL 1 MONTH
 AND timezone('UTC', w.created_at) < run_at
GROUP BY run_at, period
