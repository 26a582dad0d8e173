-- Page report over hits: one row per (pagePath, pageTitle), each event_id counted once.
WITH h AS (SELECT DISTINCT ON (event_id) * FROM hits)
SELECT pagePath, pageTitle,
       CAST(count(*) FILTER (WHERE eventName = 'page_view') AS BIGINT) AS screenPageViews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS activeUsers,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000.0
           / count(DISTINCT session_id) AS averageSessionDuration
FROM h
GROUP BY pagePath, pageTitle
