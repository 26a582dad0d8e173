-- Daily report rows between 2025-10-01 and 2025-12-31, tagged with their 30-day chunk.
WITH h AS (
    SELECT DISTINCT ON (event_id) *, CAST(timezone('UTC', ts) AS DATE) AS d FROM hits
    WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
), c AS (
    SELECT *, DATE '2025-10-01' + CAST(floor((d - DATE '2025-10-01') / 30) * 30 AS INTEGER) AS cs
    FROM h
)
SELECT strftime(cs, '%Y-%m-%d') || '_' || strftime(least(cs + 29, DATE '2025-12-31'), '%Y-%m-%d') AS chunk,
       strftime(d, '%Y%m%d') AS date, pagePath, deviceCategory, country, sessionSource, sessionMedium,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS activeUsers,
       CAST(count(DISTINCT user_id) FILTER (WHERE eventName = 'first_visit') AS BIGINT) AS newUsers,
       CAST(count(*) FILTER (WHERE eventName = 'page_view') AS BIGINT) AS screenPageViews,
       CAST(count(DISTINCT session_id) - count(DISTINCT session_id) FILTER (WHERE session_engaged)
            AS DOUBLE) / count(DISTINCT session_id) AS bounceRate,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000.0
           / count(DISTINCT session_id) AS averageSessionDuration,
       CAST(count(DISTINCT event_id) AS BIGINT) AS eventCount
FROM c
GROUP BY cs, d, pagePath, deviceCategory, country, sessionSource, sessionMedium
