-- Months from 2024-01 to 2025-12 with no landed recovery file.
WITH cal AS (
    SELECT CAST(m AS DATE) AS period_start FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
), landed AS (
    SELECT DISTINCT replace(replace(substr(path, length('s3a://audience-lake/recovery/stats/') + 1), 'stats_', ''), '.json', '') AS period
    FROM lake_listing
    WHERE starts_with(path, 's3a://audience-lake/recovery/stats/')
      AND strpos(substr(path, length('s3a://audience-lake/recovery/stats/') + 1), '/') = 0
      AND ends_with(path, '.json')
)
SELECT strftime(period_start, '%Y-%m') AS period, period_start,
       CAST(period_start + INTERVAL 1 MONTH AS DATE) AS period_end
FROM cal WHERE strftime(period_start, '%Y-%m') NOT IN (SELECT period FROM landed)
