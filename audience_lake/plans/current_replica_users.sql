-- Newest ops.users message per id, parsed with its declared field types.
WITH latest AS (
    SELECT TRY_CAST(decode(key) AS BIGINT) AS id, decode(value) AS text, "partition" AS kafka_partition,
           "offset" AS kafka_offset
    FROM table_log WHERE topic = 'ops.users' AND TRY_CAST(decode(key) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(decode(key) AS BIGINT)
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id,
       CASE WHEN json_type(text, '$.email') = 'VARCHAR' THEN json_extract_string(text, '$.email') END AS email,
       CASE WHEN json_type(text, '$.display_name') = 'VARCHAR' THEN json_extract_string(text, '$.display_name') END AS display_name,
       CASE WHEN json_type(text, '$.country') = 'VARCHAR' THEN json_extract_string(text, '$.country') END AS country,
       CASE WHEN json_type(text, '$.birth_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.birth_date'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(text, '$.birth_date') AS DATE) END AS birth_date,
       CASE WHEN json_type(text, '$.is_active') = 'BOOLEAN' THEN TRY_CAST(json_extract_string(text, '$.is_active') AS BOOLEAN) END AS is_active,
       CASE WHEN json_type(text, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.created_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(json_extract_string(text, '$.created_at'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS created_at,
       CASE WHEN json_type(text, '$.updated_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.updated_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(json_extract_string(text, '$.updated_at'), 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS updated_at,
       kafka_partition, kafka_offset
FROM latest
