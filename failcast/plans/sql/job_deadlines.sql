-- Early-window deadline of every job.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
jobs AS (SELECT cluster, jid, min(start_time) AS start_time, min(timelimit) AS timelimit, count(*) AS n_readings FROM readings GROUP BY cluster, jid)
SELECT cluster, jid, start_time, timelimit, make_timestamp(epoch_us(start_time) + timelimit * 6000000) AS deadline, n_readings FROM jobs
