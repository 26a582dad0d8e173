-- Landed Bronze rows of all ingest days cleaned, newest row per seven-column grain, enriched; transformed_at is the time of the query.
WITH live_in AS (
    SELECT * FROM landed_bronze
),
live_clean_norm AS (
    SELECT * REPLACE (trim(lower(report_type)) AS report_type, trim(lower(source)) AS source,
                      trim(lower(deviceCategory)) AS deviceCategory, trim(lower(eventName)) AS eventName,
                      trim(country) AS country, trim(city) AS city)
    FROM live_in WHERE report_type IS NOT NULL
), live_clean AS (
    SELECT * REPLACE (
           CASE WHEN pagePath IN ('(not set)', '', '(none)') THEN NULL ELSE pagePath END AS pagePath,
           CASE WHEN country IN ('(not set)', '') THEN NULL ELSE country END AS country,
           CASE WHEN city IN ('(not set)', '') THEN NULL ELSE city END AS city,
           CASE WHEN eventName IN ('(not set)', '') THEN NULL ELSE eventName END AS eventName,
           CAST(round(CAST(CAST(coalesce(CAST(sessions AS DOUBLE), 0.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS sessions,
           CAST(round(CAST(CAST(coalesce(CAST(screenPageViews AS DOUBLE), 0.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS screenPageViews,
           CAST(round(CAST(CAST(coalesce(CAST(activeUsers AS DOUBLE), 0.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS activeUsers,
           CAST(round(CAST(CAST(coalesce(CAST(newUsers AS DOUBLE), 0.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS newUsers,
           CAST(round(CAST(CAST(coalesce(CAST(bounceRate AS DOUBLE), 0.0) AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS bounceRate,
           CAST(round(CAST(CAST(coalesce(CAST(averageSessionDuration AS DOUBLE), 0.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS averageSessionDuration,
           CAST(round(CAST(CAST(coalesce(CAST(eventCount AS DOUBLE), 0.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS eventCount)
    FROM live_clean_norm
),
live_kept AS (
    SELECT * FROM live_clean
    QUALIFY row_number() OVER (PARTITION BY report_type, date, pagePath, country, city, deviceCategory, eventName
                               ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
live_silver AS (
    SELECT *,
           CASE deviceCategory WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
                               WHEN 'tablet' THEN 'Tablette' ELSE 'Autre' END AS device_category_fr,
           coalesce(newUsers > 0, false) AS is_new_user,
           CAST(round(CAST(CAST(bounceRate * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS bounce_rate_pct,
           CAST(round(CAST(CAST(averageSessionDuration / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_session_duration_min
    FROM live_kept
)
SELECT kafka_key, kafka_timestamp, kafka_partition, kafka_offset, ingested_at, report_type, date, pagePath, pageTitle, sessions, screenPageViews, activeUsers, newUsers, bounceRate, averageSessionDuration, country, city, deviceCategory, eventName, eventCount, source, medium, year, month, day, now() AS transformed_at, device_category_fr, is_new_user, bounce_rate_pct, avg_session_duration_min FROM live_silver
