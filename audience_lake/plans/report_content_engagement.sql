-- Engagement report over hits: engagement seconds, engaged sessions, scrolling users per page.
WITH h AS (SELECT DISTINCT ON (event_id) * FROM hits)
SELECT pagePath,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000.0 AS userEngagementDuration,
       CAST(count(DISTINCT session_id) FILTER (WHERE session_engaged) AS BIGINT) AS engagedSessions,
       CAST(count(DISTINCT user_id) FILTER (WHERE eventName = 'scroll') AS BIGINT) AS scrolledUsers
FROM h
GROUP BY pagePath
