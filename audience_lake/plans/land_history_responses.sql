-- Rows of the latest historical response of each chunk, values taken by header name as text.
WITH h AS (
    SELECT *, start_date || '_' || end_date AS chunk FROM report_responses
    WHERE report_type = 'daily_history'
    QUALIFY row_number() OVER (PARTITION BY start_date || '_' || end_date
                               ORDER BY fetched_at DESC, response_id DESC) = 1
), r AS (
    SELECT chunk, dimension_headers AS dh, metric_headers AS mh, unnest(rows) AS row FROM h
    WHERE len(rows) > 0
)
SELECT chunk,
       row.dimension_values[list_position(dh, 'date')] AS date,
       row.dimension_values[list_position(dh, 'pagePath')] AS pagePath,
       row.dimension_values[list_position(dh, 'deviceCategory')] AS deviceCategory,
       row.dimension_values[list_position(dh, 'country')] AS country,
       row.dimension_values[list_position(dh, 'sessionSource')] AS sessionSource,
       row.dimension_values[list_position(dh, 'sessionMedium')] AS sessionMedium,
       row.metric_values[list_position(mh, 'sessions')] AS sessions,
       row.metric_values[list_position(mh, 'activeUsers')] AS activeUsers,
       row.metric_values[list_position(mh, 'newUsers')] AS newUsers,
       row.metric_values[list_position(mh, 'screenPageViews')] AS screenPageViews,
       row.metric_values[list_position(mh, 'bounceRate')] AS bounceRate,
       row.metric_values[list_position(mh, 'averageSessionDuration')] AS averageSessionDuration,
       row.metric_values[list_position(mh, 'eventCount')] AS eventCount
FROM r
