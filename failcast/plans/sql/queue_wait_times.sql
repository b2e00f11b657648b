-- Queue wait of every job in seconds.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
jobs AS (SELECT cluster, jid, min(queue) AS queue, min(submit_time) AS submit_time, min(start_time) AS start_time FROM readings GROUP BY cluster, jid)
SELECT *, (epoch_us(start_time) - epoch_us(submit_time)) / 1e6 AS wait_time_sec FROM jobs
