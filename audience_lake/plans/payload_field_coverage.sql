-- Per report type and top-level field: JSON-object messages holding that field non-null.
WITH m AS (SELECT TRY(decode(value)) AS text FROM report_log),
o AS (SELECT text FROM m WHERE coalesce(TRY(json_type(text)) = 'OBJECT', false)),
k AS (
    SELECT CASE WHEN json_type(text, '$.report_type') = 'VARCHAR' THEN json_extract_string(text, '$.report_type') END AS report_type,
           text, unnest(json_keys(text)) AS field
    FROM o
)
SELECT report_type, field, CAST(count(*) AS BIGINT) AS messages,
       field IN ('report_type', 'date', 'pagePath', 'pageTitle', 'sessions', 'screenPageViews', 'activeUsers',
                 'newUsers', 'bounceRate', 'averageSessionDuration', 'country', 'city', 'deviceCategory',
                 'eventName', 'eventCount', 'source', 'medium') AS in_typed_bronze
FROM k WHERE json_type(text, '$."' || field || '"') <> 'NULL'
GROUP BY report_type, field
