-- Traffic report over hits: sessions, new users and bounce rate per source and medium.
WITH h AS (SELECT DISTINCT ON (event_id) * FROM hits)
SELECT sessionSource, sessionMedium,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) FILTER (WHERE eventName = 'first_visit') AS BIGINT) AS newUsers,
       CAST(count(DISTINCT session_id) - count(DISTINCT session_id) FILTER (WHERE session_engaged)
            AS DOUBLE) / count(DISTINCT session_id) AS bounceRate
FROM h
GROUP BY sessionSource, sessionMedium
