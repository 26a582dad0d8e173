-- Planned 30-day chunks of 2024-05-01..2025-09-30 with landed rows and distinct dates.
WITH planned AS (
    SELECT DATE '2024-05-01' + CAST(i * 30 AS INTEGER) AS chunk_start FROM range(0, 100) t(i)
    WHERE DATE '2024-05-01' + CAST(i * 30 AS INTEGER) <= DATE '2025-09-30'
), labelled AS (
    SELECT strftime(chunk_start, '%Y-%m-%d') || '_'
               || strftime(least(chunk_start + 29, DATE '2025-09-30'), '%Y-%m-%d') AS chunk,
           chunk_start, least(chunk_start + 29, DATE '2025-09-30') AS chunk_end
    FROM planned
)
SELECT l.chunk, l.chunk_start, CAST(l.chunk_end AS DATE) AS chunk_end,
       CAST(count(h.chunk) AS BIGINT) AS rows,
       CAST(count(DISTINCT h.date) AS BIGINT) AS distinct_dates,
       CASE WHEN count(h.chunk) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM labelled l LEFT JOIN daily_history h ON h.chunk = l.chunk
GROUP BY l.chunk, l.chunk_start, l.chunk_end
