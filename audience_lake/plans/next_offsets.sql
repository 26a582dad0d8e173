-- Next offset (largest plus one) of every topic partition of both message logs.
SELECT topic, "partition", CAST(max("offset") + 1 AS BIGINT) AS next_offset
FROM (SELECT topic, "partition", "offset" FROM report_log
      UNION ALL SELECT topic, "partition", "offset" FROM table_log)
GROUP BY topic, "partition"
