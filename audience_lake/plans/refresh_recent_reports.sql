-- The five live reports over hits received by 2025-12-31 12:00 UTC with ts on 2025-12-30/31 UTC.
WITH h AS (
    SELECT DISTINCT ON (event_id) * FROM hits
    WHERE received_at <= TIMESTAMPTZ '2025-12-31 12:00:00+00'
      AND CAST(timezone('UTC', ts) AS DATE) IN (DATE '2025-12-30', DATE '2025-12-31')
)
SELECT report_type, TIMESTAMPTZ '2025-12-31 12:00:00+00' AS fetched_at, * EXCLUDE (report_type) FROM (
SELECT 'page_views' AS report_type, pagePath, pageTitle,
       NULL::VARCHAR AS sessionSource, NULL::VARCHAR AS sessionMedium, NULL::VARCHAR AS deviceCategory,
       NULL::VARCHAR AS operatingSystem, NULL::VARCHAR AS browser, NULL::VARCHAR AS eventName,
       CAST(count(*) FILTER (WHERE eventName = 'page_view') AS BIGINT) AS screenPageViews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS activeUsers,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000.0 / count(DISTINCT session_id) AS averageSessionDuration,
       NULL::BIGINT AS sessions, NULL::BIGINT AS newUsers, NULL::DOUBLE AS bounceRate,
       NULL::BIGINT AS eventCount, NULL::DOUBLE AS eventCountPerUser,
       NULL::DOUBLE AS userEngagementDuration, NULL::BIGINT AS engagedSessions, NULL::BIGINT AS scrolledUsers
FROM h GROUP BY pagePath, pageTitle
UNION ALL
SELECT 'user_traffic', NULL, NULL, sessionSource, sessionMedium, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL,
       CAST(count(DISTINCT session_id) AS BIGINT),
       CAST(count(DISTINCT user_id) FILTER (WHERE eventName = 'first_visit') AS BIGINT),
       CAST(count(DISTINCT session_id) - count(DISTINCT session_id) FILTER (WHERE session_engaged) AS DOUBLE)
           / count(DISTINCT session_id),
       NULL, NULL, NULL, NULL, NULL
FROM h GROUP BY sessionSource, sessionMedium
UNION ALL
SELECT 'device_info', NULL, NULL, NULL, NULL, deviceCategory, operatingSystem, browser, NULL,
       NULL, CAST(count(DISTINCT user_id) AS BIGINT), NULL,
       CAST(count(DISTINCT session_id) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM h GROUP BY deviceCategory, operatingSystem, browser
UNION ALL
SELECT 'events', NULL, NULL, NULL, NULL, NULL, NULL, NULL, eventName,
       NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(count(DISTINCT event_id) AS BIGINT),
       CAST(count(DISTINCT event_id) AS DOUBLE) / nullif(count(DISTINCT user_id), 0),
       NULL, NULL, NULL
FROM h GROUP BY eventName
UNION ALL
SELECT 'content_engagement', pagePath, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000.0,
       CAST(count(DISTINCT session_id) FILTER (WHERE session_engaged) AS BIGINT),
       CAST(count(DISTINCT user_id) FILTER (WHERE eventName = 'scroll') AS BIGINT)
FROM h GROUP BY pagePath
)
