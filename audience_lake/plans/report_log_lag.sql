-- Delay between fetch and broker time per report type and hour; the percentile is the first delay that 95 % don't exceed.
WITH msg AS (
    SELECT "timestamp" AS sent, TRY(decode(value)) AS text FROM report_log
), field AS (
    SELECT sent,
           CASE WHEN TRY(json_type(text)) = 'OBJECT' AND TRY(json_type(text, '$.report_type')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.report_type')) END AS kind,
           CASE WHEN TRY(json_type(text)) = 'OBJECT' AND TRY(json_type(text, '$.timestamp')) = 'VARCHAR' THEN TRY(json_extract_string(text, '$.timestamp')) END AS fetched
    FROM msg
), delay AS (
    SELECT trim(lower(coalesce(kind, 'unknown'))) AS report_type, date_trunc('hour', timezone('UTC', sent)) AS hour,
           CASE WHEN regexp_full_match(fetched, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
                THEN epoch_us(timezone('UTC', sent)) - epoch_us(TRY_CAST(fetched AS TIMESTAMP)) END AS d
    FROM field
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY report_type, hour ORDER BY d NULLS LAST) AS place, count(d) OVER (PARTITION BY report_type, hour) AS n FROM delay
)
SELECT report_type, timezone('UTC', hour) AS hour, count(*) AS messages, count(d) AS timed_messages, min(d) / 1e6 AS min_delay_sec,
       CAST(sum(d) AS DOUBLE) / nullif(count(d), 0) / 1e6 AS avg_delay_sec, min(d) FILTER (100 * place >= 95 * n) / 1e6 AS p95_delay_sec, max(d) / 1e6 AS max_delay_sec
FROM placed GROUP BY report_type, hour
