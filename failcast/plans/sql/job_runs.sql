WITH readings AS (SELECT *, CASE WHEN source_file LIKE '%\_S.parquet' ESCAPE '\' THEN 'S' WHEN source_file LIKE '%\_C.parquet' ESCAPE '\' THEN 'C' ELSE 'Anvil' END AS cluster FROM telemetry WHERE start_time IS NOT NULL),
starts AS (SELECT DISTINCT cluster, jid, start_time FROM readings),
gaps AS (SELECT *, date_diff('day', lag(start_time) OVER w, start_time) AS gap FROM starts WINDOW w AS (PARTITION BY cluster, jid ORDER BY start_time)),
runs AS (
  SELECT *, CAST(sum(CASE WHEN gap <= 2 THEN 0 ELSE 1 END) OVER (PARTITION BY cluster, jid ORDER BY start_time) AS INTEGER) AS run FROM gaps
)
SELECT cluster, jid, run, min(start_time) AS first_start, max(start_time) AS last_start, min(submit_time) AS submit_time, min(end_time) AS end_time,
  min(account) AS account, min(username) AS username, min(exitcode) AS exitcode,
  CAST(CASE WHEN min(exitcode) IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 1 WHEN min(exitcode) = 'COMPLETED' THEN 0 END AS INTEGER) AS label,
  count(*) AS n_readings, count(*) FILTER ("time" <= start_time + to_microseconds(timelimit * 6000000)) AS n_rows_in_window
FROM readings JOIN runs USING (cluster, jid, start_time) GROUP BY cluster, jid, run
