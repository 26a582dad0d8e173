-- Technology report over hits: active users and sessions per device, OS and browser.
WITH h AS (SELECT DISTINCT ON (event_id) * FROM hits)
SELECT deviceCategory, operatingSystem, browser,
       CAST(count(DISTINCT user_id) AS BIGINT) AS activeUsers,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM h
GROUP BY deviceCategory, operatingSystem, browser
