-- Newest ops.watchings message per id, parsed with its declared field types.
WITH latest AS (
    SELECT TRY_CAST(decode(key) AS BIGINT) AS id, decode(value) AS text, "partition" AS kafka_partition,
           "offset" AS kafka_offset
    FROM table_log WHERE topic = 'ops.watchings' AND TRY_CAST(decode(key) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(decode(key) AS BIGINT)
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id,
       CASE WHEN json_type(text, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN json_type(text, '$.profile_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.profile_id') AS BIGINT) END AS profile_id,
       CASE WHEN json_type(text, '$.content_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.content_id') AS BIGINT) END AS content_id,
       CASE WHEN json_type(text, '$.started_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.started_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(json_extract_string(text, '$.started_at'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS started_at,
       CASE WHEN json_type(text, '$.ended_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.ended_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(json_extract_string(text, '$.ended_at'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS ended_at,
       CASE WHEN json_type(text, '$.duration_watched') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.duration_watched') AS BIGINT) END AS duration_watched,
       CASE WHEN json_type(text, '$.progress') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(text, '$.progress') AS DOUBLE) END AS progress,
       CASE WHEN json_type(text, '$.device') = 'VARCHAR' THEN json_extract_string(text, '$.device') END AS device,
       CASE WHEN json_type(text, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.created_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(json_extract_string(text, '$.created_at'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS created_at,
       CASE WHEN json_type(text, '$.updated_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.updated_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(json_extract_string(text, '$.updated_at'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS updated_at,
       kafka_partition, kafka_offset
FROM latest
