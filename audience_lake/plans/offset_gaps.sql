-- Maximal runs of absent offsets between the first and last offset of each topic partition.
WITH o AS (
    SELECT DISTINCT topic, "partition", "offset"
    FROM (SELECT topic, "partition", "offset" FROM report_log
          UNION ALL SELECT topic, "partition", "offset" FROM table_log)
), n AS (
    SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o
)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing
FROM n WHERE nxt - "offset" > 1
