-- Report messages that are NULL, empty, not UTF-8 or not exactly one JSON object.
WITH m AS (
    SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
           value, TRY(decode(value)) AS text
    FROM report_log
), r AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null'
                   WHEN octet_length(value) = 0 THEN 'empty'
                   WHEN text IS NULL THEN 'not_utf8'
                   WHEN coalesce(TRY(json_type(text)), '') <> 'OBJECT' THEN 'not_json'
              END AS reason
    FROM m
)
SELECT kafka_partition, kafka_offset, kafka_timestamp, reason,
       CASE WHEN reason IN ('empty', 'not_json') THEN text END AS raw_text
FROM r WHERE reason IS NOT NULL
