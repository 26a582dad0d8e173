-- Positional response values named by header; metric text typed by its spelling.
WITH r AS (
    SELECT response_id, report_type, dimension_headers AS dh, metric_headers AS mh,
           unnest(rows) AS row, unnest(range(len(rows))) AS row_index
    FROM report_responses WHERE len(rows) > 0
), cells AS (
    SELECT response_id, report_type, row_index, 'dimension' AS kind,
           unnest(range(len(dh))) AS position, unnest(dh) AS field, row.dimension_values AS vals FROM r
    UNION ALL
    SELECT response_id, report_type, row_index, 'metric', unnest(range(len(mh))), unnest(mh),
           row.metric_values FROM r
), t AS (SELECT *, vals[position + 1] AS text FROM cells)
SELECT response_id, report_type, CAST(row_index AS INTEGER) AS row_index, kind,
       CAST(position AS INTEGER) AS position, field, text,
       CASE WHEN kind = 'metric' AND strpos(text, '.') = 0 AND regexp_full_match(trim(text), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(text) AS BIGINT) END AS number_long,
       CASE WHEN kind = 'metric' AND strpos(text, '.') > 0 AND isfinite(TRY_CAST(text AS DOUBLE))
            THEN TRY_CAST(text AS DOUBLE) END AS number_double
FROM t
