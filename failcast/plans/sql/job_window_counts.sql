-- In-window readings and hosts next to all readings, per job.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT * FROM (
  SELECT cluster, jid, count(*) FILTER (WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000) AS n_rows_in_window,
    count(DISTINCT host) FILTER (WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000) AS n_hosts_in_window, count(*) AS n_rows_total
  FROM readings GROUP BY cluster, jid
) WHERE n_rows_in_window > 0
