-- Newest ops.user-subscriptions message per id, parsed with its declared field types.
WITH latest AS (
    SELECT TRY_CAST(decode(key) AS BIGINT) AS id, decode(value) AS text, "partition" AS kafka_partition,
           "offset" AS kafka_offset
    FROM table_log WHERE topic = 'ops.user-subscriptions' AND TRY_CAST(decode(key) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(decode(key) AS BIGINT)
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id,
       CASE WHEN json_type(text, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN json_type(text, '$.subscription_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.subscription_id') AS BIGINT) END AS subscription_id,
       CASE WHEN json_type(text, '$.status') = 'VARCHAR' THEN json_extract_string(text, '$.status') END AS status,
       CASE WHEN json_type(text, '$.start_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.start_date'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(text, '$.start_date') AS DATE) END AS start_date,
       CASE WHEN json_type(text, '$.end_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.end_date'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(text, '$.end_date') AS DATE) END AS end_date,
       CASE WHEN json_type(text, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(text, '$.amount') AS DECIMAL(10, 2)) END AS amount,
       CASE WHEN json_type(text, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.created_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(json_extract_string(text, '$.created_at'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS created_at,
       kafka_partition, kafka_offset
FROM latest
