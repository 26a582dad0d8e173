-- Daily report over hits per UTC day, page, device, country, source and medium.
WITH h AS (
    SELECT DISTINCT ON (event_id) *, strftime(timezone('UTC', ts), '%Y%m%d') AS date FROM hits
)
SELECT date, pagePath, deviceCategory, country, sessionSource, sessionMedium,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS activeUsers,
       CAST(count(DISTINCT user_id) FILTER (WHERE eventName = 'first_visit') AS BIGINT) AS newUsers,
       CAST(count(*) FILTER (WHERE eventName = 'page_view') AS BIGINT) AS screenPageViews,
       CAST(count(DISTINCT session_id) - count(DISTINCT session_id) FILTER (WHERE session_engaged)
            AS DOUBLE) / count(DISTINCT session_id) AS bounceRate,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000.0
           / count(DISTINCT session_id) AS averageSessionDuration,
       CAST(count(DISTINCT event_id) AS BIGINT) AS eventCount
FROM h
GROUP BY date, pagePath, deviceCategory, country, sessionSource, sessionMedium
