-- Running viewings after every instant at which one starts or ends, and at every midnight; the first maximum per date.
WITH span AS (
    SELECT timezone('UTC', started_at) AS b, coalesce(timezone('UTC', ended_at), timezone('UTC', started_at) + to_seconds(watched_sec)) AS e FROM watchings
), event AS (
    SELECT b AS t, 1 AS c FROM span WHERE e > b UNION ALL SELECT e, -1 FROM span WHERE e > b
    UNION ALL SELECT CAST(d AS TIMESTAMP), 0 FROM (SELECT unnest(range(min(date_trunc('day', b)), max(e) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM span WHERE e > b)
), running AS (
    SELECT t, sum(sum(c)) OVER (ORDER BY t) AS n FROM event GROUP BY t
)
SELECT CAST(t AS DATE) AS date, CAST(max(n) AS BIGINT) AS peak, timezone('UTC', arg_max(t, (n, -epoch_us(t)))) AS peak_at
FROM running GROUP BY 1 HAVING max(n) > 0
