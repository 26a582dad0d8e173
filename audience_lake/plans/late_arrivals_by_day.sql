-- Per UTC event day: late (later UTC day) and early (before ts) arrivals, longest delay.
WITH h AS (SELECT DISTINCT ON (event_id) * FROM hits)
SELECT strftime(timezone('UTC', ts), '%Y%m%d') AS date,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE)
                                   > CAST(timezone('UTC', ts) AS DATE)) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE received_at < ts) AS BIGINT) AS early_events,
       max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS max_delay_sec
FROM h
GROUP BY 1
