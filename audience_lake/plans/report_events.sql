-- Event report over hits: event count and events per active user per event name.
WITH h AS (SELECT DISTINCT ON (event_id) * FROM hits)
SELECT eventName,
       CAST(count(DISTINCT event_id) AS BIGINT) AS eventCount,
       CAST(count(DISTINCT event_id) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS eventCountPerUser
FROM h
GROUP BY eventName
