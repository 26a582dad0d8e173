-- The default custom report: daily traffic per country and device in November 2025.
WITH h AS (
    SELECT DISTINCT ON (event_id) *, strftime(timezone('UTC', ts), '%Y%m%d') AS date FROM hits
    WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
)
SELECT date, country, deviceCategory,
       CAST(count(DISTINCT user_id) AS BIGINT) AS activeUsers,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE session_engaged) AS BIGINT) AS engagedSessions,
       CAST(count(DISTINCT session_id) - count(DISTINCT session_id) FILTER (WHERE session_engaged)
            AS DOUBLE) / count(DISTINCT session_id) AS bounceRate,
       CAST(count(*) FILTER (WHERE eventName = 'page_view') AS BIGINT) AS screenPageViews,
       CAST(count(DISTINCT event_id) AS BIGINT) AS eventCount,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000.0
           / count(DISTINCT session_id) AS averageSessionDuration
FROM h
GROUP BY date, country, deviceCategory
