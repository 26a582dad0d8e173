-- Wide Bronze cleaned, newest row per full grain, enriched; processing-time columns are the time of the query.
WITH msg AS (
    SELECT decode(key) AS kafka_key, "timestamp" AS kafka_timestamp, "partition" AS kafka_partition,
           "offset" AS kafka_offset, TRY(decode(value)) AS text
    FROM report_log
), obj AS (
    SELECT *, coalesce(TRY(json_type(text)) = 'OBJECT', false) AS is_obj FROM msg
), parsed AS (
    SELECT kafka_key, kafka_timestamp, kafka_partition, kafka_offset,
           CASE WHEN is_obj AND TRY(json_type(text, '$.report_type')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.report_type')) END AS report_type,
           CASE WHEN is_obj AND TRY(json_type(text, '$.timestamp')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.timestamp')) END AS timestamp,
           CASE WHEN is_obj AND TRY(json_type(text, '$.date')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.date')) END AS date,
           CASE WHEN is_obj AND TRY(json_type(text, '$.pagePath')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.pagePath')) END AS pagePath,
           CASE WHEN is_obj AND TRY(json_type(text, '$.pageTitle')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.pageTitle')) END AS pageTitle,
           CASE WHEN is_obj AND TRY(json_type(text, '$.sessionSource')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.sessionSource')) END AS sessionSource,
           CASE WHEN is_obj AND TRY(json_type(text, '$.sessionMedium')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.sessionMedium')) END AS sessionMedium,
           CASE WHEN is_obj AND TRY(json_type(text, '$.operatingSystem')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.operatingSystem')) END AS operatingSystem,
           CASE WHEN is_obj AND TRY(json_type(text, '$.browser')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.browser')) END AS browser,
           CASE WHEN is_obj AND TRY(json_type(text, '$.country')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.country')) END AS country,
           CASE WHEN is_obj AND TRY(json_type(text, '$.city')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.city')) END AS city,
           CASE WHEN is_obj AND TRY(json_type(text, '$.deviceCategory')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.deviceCategory')) END AS deviceCategory,
           CASE WHEN is_obj AND TRY(json_type(text, '$.eventName')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.eventName')) END AS eventName,
           CASE WHEN is_obj AND TRY(json_type(text, '$.source')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.source')) END AS source,
           CASE WHEN is_obj AND TRY(json_type(text, '$.medium')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.medium')) END AS medium,
           CASE WHEN is_obj AND TRY(json_type(text, '$.sessions')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.sessions')) AS BIGINT) WHEN is_obj AND TRY(json_type(text, '$.sessions')) = 'DOUBLE' AND TRY_CAST(TRY(json_extract_string(text, '$.sessions')) AS DOUBLE) = floor(TRY_CAST(TRY(json_extract_string(text, '$.sessions')) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(TRY(json_extract_string(text, '$.sessions')) AS DOUBLE) AS BIGINT) END AS sessions,
           CASE WHEN is_obj AND TRY(json_type(text, '$.screenPageViews')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.screenPageViews')) AS BIGINT) WHEN is_obj AND TRY(json_type(text, '$.screenPageViews')) = 'DOUBLE' AND TRY_CAST(TRY(json_extract_string(text, '$.screenPageViews')) AS DOUBLE) = floor(TRY_CAST(TRY(json_extract_string(text, '$.screenPageViews')) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(TRY(json_extract_string(text, '$.screenPageViews')) AS DOUBLE) AS BIGINT) END AS screenPageViews,
           CASE WHEN is_obj AND TRY(json_type(text, '$.activeUsers')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.activeUsers')) AS BIGINT) WHEN is_obj AND TRY(json_type(text, '$.activeUsers')) = 'DOUBLE' AND TRY_CAST(TRY(json_extract_string(text, '$.activeUsers')) AS DOUBLE) = floor(TRY_CAST(TRY(json_extract_string(text, '$.activeUsers')) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(TRY(json_extract_string(text, '$.activeUsers')) AS DOUBLE) AS BIGINT) END AS activeUsers,
           CASE WHEN is_obj AND TRY(json_type(text, '$.newUsers')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.newUsers')) AS BIGINT) WHEN is_obj AND TRY(json_type(text, '$.newUsers')) = 'DOUBLE' AND TRY_CAST(TRY(json_extract_string(text, '$.newUsers')) AS DOUBLE) = floor(TRY_CAST(TRY(json_extract_string(text, '$.newUsers')) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(TRY(json_extract_string(text, '$.newUsers')) AS DOUBLE) AS BIGINT) END AS newUsers,
           CASE WHEN is_obj AND TRY(json_type(text, '$.eventCount')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.eventCount')) AS BIGINT) WHEN is_obj AND TRY(json_type(text, '$.eventCount')) = 'DOUBLE' AND TRY_CAST(TRY(json_extract_string(text, '$.eventCount')) AS DOUBLE) = floor(TRY_CAST(TRY(json_extract_string(text, '$.eventCount')) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(TRY(json_extract_string(text, '$.eventCount')) AS DOUBLE) AS BIGINT) END AS eventCount,
           CASE WHEN is_obj AND TRY(json_type(text, '$.engagedSessions')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.engagedSessions')) AS BIGINT) WHEN is_obj AND TRY(json_type(text, '$.engagedSessions')) = 'DOUBLE' AND TRY_CAST(TRY(json_extract_string(text, '$.engagedSessions')) AS DOUBLE) = floor(TRY_CAST(TRY(json_extract_string(text, '$.engagedSessions')) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(TRY(json_extract_string(text, '$.engagedSessions')) AS DOUBLE) AS BIGINT) END AS engagedSessions,
           CASE WHEN is_obj AND TRY(json_type(text, '$.scrolledUsers')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.scrolledUsers')) AS BIGINT) WHEN is_obj AND TRY(json_type(text, '$.scrolledUsers')) = 'DOUBLE' AND TRY_CAST(TRY(json_extract_string(text, '$.scrolledUsers')) AS DOUBLE) = floor(TRY_CAST(TRY(json_extract_string(text, '$.scrolledUsers')) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(TRY(json_extract_string(text, '$.scrolledUsers')) AS DOUBLE) AS BIGINT) END AS scrolledUsers,
           CASE WHEN is_obj AND TRY(json_type(text, '$.bounceRate')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY(json_extract_string(text, '$.bounceRate')) AS DOUBLE) END AS bounceRate,
           CASE WHEN is_obj AND TRY(json_type(text, '$.averageSessionDuration')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY(json_extract_string(text, '$.averageSessionDuration')) AS DOUBLE) END AS averageSessionDuration,
           CASE WHEN is_obj AND TRY(json_type(text, '$.eventCountPerUser')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY(json_extract_string(text, '$.eventCountPerUser')) AS DOUBLE) END AS eventCountPerUser,
           CASE WHEN is_obj AND TRY(json_type(text, '$.userEngagementDuration')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY(json_extract_string(text, '$.userEngagementDuration')) AS DOUBLE) END AS userEngagementDuration,
           CASE WHEN text IS NOT NULL AND NOT is_obj THEN text END AS _corrupt_record
    FROM obj
), wide_in AS (
    SELECT * REPLACE (coalesce(report_type, 'unknown') AS report_type,
                      coalesce(source, sessionSource) AS source,
                      coalesce(medium, sessionMedium) AS medium)
    FROM parsed
),
wide_clean0_norm AS (
    SELECT * REPLACE (trim(lower(report_type)) AS report_type, trim(lower(source)) AS source,
                      trim(lower(deviceCategory)) AS deviceCategory, trim(lower(eventName)) AS eventName,
                      trim(country) AS country, trim(city) AS city)
    FROM wide_in WHERE report_type IS NOT NULL
), wide_clean0 AS (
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
    FROM wide_clean0_norm
), wide_clean AS (
    SELECT * REPLACE (coalesce(CAST(engagedSessions AS DOUBLE), 0.0) AS engagedSessions,
           coalesce(CAST(scrolledUsers AS DOUBLE), 0.0) AS scrolledUsers,
           coalesce(CAST(eventCountPerUser AS DOUBLE), 0.0) AS eventCountPerUser,
           coalesce(CAST(userEngagementDuration AS DOUBLE), 0.0) AS userEngagementDuration) FROM wide_clean0
),
wide_kept AS (
    SELECT * FROM wide_clean
    QUALIFY row_number() OVER (PARTITION BY report_type, date, pagePath, pageTitle, country, city, deviceCategory,
                                            eventName, source, medium, operatingSystem, browser
                               ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
wide_silver AS (
    SELECT *,
           CASE deviceCategory WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
                               WHEN 'tablet' THEN 'Tablette' ELSE 'Autre' END AS device_category_fr,
           coalesce(newUsers > 0, false) AS is_new_user,
           CAST(round(CAST(CAST(bounceRate * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS bounce_rate_pct,
           CAST(round(CAST(CAST(averageSessionDuration / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_session_duration_min
    FROM wide_kept
)
SELECT kafka_key, kafka_timestamp, kafka_partition, kafka_offset, now() AS ingested_at, report_type, timestamp, date, pagePath, pageTitle, sessionSource, sessionMedium, operatingSystem, browser, country, city, deviceCategory, eventName, source, medium, sessions, screenPageViews, activeUsers, newUsers, eventCount, engagedSessions, scrolledUsers, bounceRate, averageSessionDuration, eventCountPerUser, userEngagementDuration, _corrupt_record, now() AS transformed_at, device_category_fr, is_new_user, bounce_rate_pct, avg_session_duration_min FROM wide_silver
