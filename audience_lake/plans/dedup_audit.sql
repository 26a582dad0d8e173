-- Cleaned live rows before and after the seven-column deduplication.
WITH msg AS (
    SELECT decode(key) AS kafka_key, "timestamp" AS kafka_timestamp, "partition" AS kafka_partition,
           "offset" AS kafka_offset, TRY(decode(value)) AS text
    FROM report_log
), obj AS (
    SELECT *, coalesce(TRY(json_type(text)) = 'OBJECT', false) AS is_obj FROM msg
), bronze AS (
    SELECT kafka_key, kafka_timestamp, kafka_partition, kafka_offset,
           CASE WHEN is_obj AND TRY(json_type(text, '$.report_type')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.report_type')) END AS report_type,
           CASE WHEN is_obj AND TRY(json_type(text, '$.date')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.date')) END AS date,
           CASE WHEN is_obj AND TRY(json_type(text, '$.pagePath')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.pagePath')) END AS pagePath,
           CASE WHEN is_obj AND TRY(json_type(text, '$.pageTitle')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.pageTitle')) END AS pageTitle,
           CASE WHEN is_obj AND TRY(json_type(text, '$.sessions')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.sessions')) AS BIGINT) END AS sessions,
           CASE WHEN is_obj AND TRY(json_type(text, '$.screenPageViews')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.screenPageViews')) AS BIGINT) END AS screenPageViews,
           CASE WHEN is_obj AND TRY(json_type(text, '$.activeUsers')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.activeUsers')) AS BIGINT) END AS activeUsers,
           CASE WHEN is_obj AND TRY(json_type(text, '$.newUsers')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.newUsers')) AS BIGINT) END AS newUsers,
           CASE WHEN is_obj AND TRY(json_type(text, '$.bounceRate')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY(json_extract_string(text, '$.bounceRate')) AS DOUBLE) END AS bounceRate,
           CASE WHEN is_obj AND TRY(json_type(text, '$.averageSessionDuration')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY(json_extract_string(text, '$.averageSessionDuration')) AS DOUBLE) END AS averageSessionDuration,
           CASE WHEN is_obj AND TRY(json_type(text, '$.country')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.country')) END AS country,
           CASE WHEN is_obj AND TRY(json_type(text, '$.city')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.city')) END AS city,
           CASE WHEN is_obj AND TRY(json_type(text, '$.deviceCategory')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.deviceCategory')) END AS deviceCategory,
           CASE WHEN is_obj AND TRY(json_type(text, '$.eventName')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.eventName')) END AS eventName,
           CASE WHEN is_obj AND TRY(json_type(text, '$.eventCount')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(TRY(json_extract_string(text, '$.eventCount')) AS BIGINT) END AS eventCount,
           CASE WHEN is_obj AND TRY(json_type(text, '$.source')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.source')) END AS source,
           CASE WHEN is_obj AND TRY(json_type(text, '$.medium')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.medium')) END AS medium
    FROM obj
), live_in AS (
    SELECT * REPLACE (coalesce(report_type, 'unknown') AS report_type) FROM bronze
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
)
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM (SELECT DISTINCT report_type, date, pagePath, country, city, deviceCategory, eventName FROM live_clean)) AS BIGINT) AS rows_after,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT report_type, date, pagePath, country, city, deviceCategory, eventName FROM live_clean)) AS BIGINT) AS rows_removed
FROM live_clean
