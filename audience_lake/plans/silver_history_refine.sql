-- The historical report in Silver: parsed metrics, cleaned, one row per grain, enriched; processing-time columns are the time of the query.
WITH hist_in AS (
    SELECT NULL::VARCHAR AS kafka_key, NULL::TIMESTAMPTZ AS kafka_timestamp, NULL::INTEGER AS kafka_partition,
           NULL::BIGINT AS kafka_offset,
           'daily_history' AS report_type, date, pagePath, NULL::VARCHAR AS pageTitle,
           CASE WHEN isfinite(TRY_CAST(sessions AS DOUBLE)) THEN TRY_CAST(sessions AS DOUBLE) END AS sessions, CASE WHEN isfinite(TRY_CAST(screenPageViews AS DOUBLE)) THEN TRY_CAST(screenPageViews AS DOUBLE) END AS screenPageViews, CASE WHEN isfinite(TRY_CAST(activeUsers AS DOUBLE)) THEN TRY_CAST(activeUsers AS DOUBLE) END AS activeUsers,
           CASE WHEN isfinite(TRY_CAST(newUsers AS DOUBLE)) THEN TRY_CAST(newUsers AS DOUBLE) END AS newUsers, CASE WHEN isfinite(TRY_CAST(bounceRate AS DOUBLE)) THEN TRY_CAST(bounceRate AS DOUBLE) END AS bounceRate, CASE WHEN isfinite(TRY_CAST(averageSessionDuration AS DOUBLE)) THEN TRY_CAST(averageSessionDuration AS DOUBLE) END AS averageSessionDuration,
           country, NULL::VARCHAR AS city, deviceCategory, NULL::VARCHAR AS eventName,
           CASE WHEN isfinite(TRY_CAST(eventCount AS DOUBLE)) THEN TRY_CAST(eventCount AS DOUBLE) END AS eventCount, sessionSource AS source, sessionMedium AS medium,
           pagePath AS raw_p, sessionSource AS raw_s, country AS raw_c, deviceCategory AS raw_d
    FROM daily_history
),
hist_clean_norm AS (
    SELECT * REPLACE (trim(lower(report_type)) AS report_type, trim(lower(source)) AS source,
                      trim(lower(deviceCategory)) AS deviceCategory, trim(lower(eventName)) AS eventName,
                      trim(country) AS country, trim(city) AS city)
    FROM hist_in WHERE report_type IS NOT NULL
), hist_clean AS (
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
    FROM hist_clean_norm
),
hist_kept AS (
    SELECT * EXCLUDE (raw_p, raw_s, raw_c, raw_d) FROM hist_clean
    QUALIFY row_number() OVER (PARTITION BY report_type, date, pagePath, deviceCategory, country, source, medium
                               ORDER BY raw_p DESC, raw_s DESC, raw_c DESC, raw_d DESC) = 1
),
hist_silver AS (
    SELECT *,
           CASE deviceCategory WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
                               WHEN 'tablet' THEN 'Tablette' ELSE 'Autre' END AS device_category_fr,
           coalesce(newUsers > 0, false) AS is_new_user,
           CAST(round(CAST(CAST(bounceRate * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS bounce_rate_pct,
           CAST(round(CAST(CAST(averageSessionDuration / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_session_duration_min
    FROM hist_kept
)
SELECT kafka_key, kafka_timestamp, kafka_partition, kafka_offset, now() AS ingested_at, report_type, date, pagePath, pageTitle, sessions, screenPageViews, activeUsers, newUsers, bounceRate, averageSessionDuration, country, city, deviceCategory, eventName, eventCount, source, medium, CAST(year(timezone('UTC', now())) AS INTEGER) AS year, CAST(month(timezone('UTC', now())) AS INTEGER) AS month, CAST(day(timezone('UTC', now())) AS INTEGER) AS day, now() AS transformed_at, device_category_fr, is_new_user, bounce_rate_pct, avg_session_duration_min FROM hist_silver
