-- One row per session, its hits in order of event time and id.
WITH hit AS (SELECT DISTINCT * EXCLUDE (received_at) FROM hits)
SELECT session_id, arg_min(user_id, (ts, event_id)) FILTER (user_id IS NOT NULL) AS user_id, min(ts) AS started_at, max(ts) AS ended_at,
       first(sessionSource ORDER BY ts, event_id) AS source, first(sessionMedium ORDER BY ts, event_id) AS medium,
       count(*) AS events, count(*) FILTER (eventName = 'page_view') AS page_views,
       first(pagePath ORDER BY ts, event_id) FILTER (eventName = 'page_view') AS landing_page,
       last(pagePath ORDER BY ts, event_id) FILTER (eventName = 'page_view') AS exit_page,
       CAST(sum(coalesce(engagement_msec, 0)) AS DOUBLE) / 1000 AS engagement_sec, coalesce(bool_or(session_engaged), false) AS engaged
FROM hit GROUP BY session_id
