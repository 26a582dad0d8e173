-- Rows of the history backfill per planned 30-day chunk, with run totals.
WITH planned AS (
    SELECT DATE '2025-10-01' + CAST(i * 30 AS INTEGER) AS cs FROM range(0, 4) t(i)
    WHERE DATE '2025-10-01' + CAST(i * 30 AS INTEGER) <= DATE '2025-12-31'
), h AS (
    SELECT DISTINCT ON (event_id) *, CAST(timezone('UTC', ts) AS DATE) AS d FROM hits
    WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
), g AS (
    SELECT DATE '2025-10-01' + CAST(floor((d - DATE '2025-10-01') / 30) * 30 AS INTEGER) AS cs
    FROM h GROUP BY d, pagePath, deviceCategory, country, sessionSource, sessionMedium
), per AS (
    SELECT strftime(p.cs, '%Y-%m-%d') || '_' || strftime(least(p.cs + 29, DATE '2025-12-31'), '%Y-%m-%d') AS chunk,
           CAST(count(g.cs) AS BIGINT) AS rows
    FROM planned p LEFT JOIN g ON g.cs = p.cs GROUP BY p.cs
)
SELECT chunk, rows, CASE WHEN rows > 0 THEN 'ok' ELSE 'empty' END AS status,
       CAST(sum(rows) OVER () AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE rows > 0) OVER () AS BIGINT) AS written_chunks
FROM per
