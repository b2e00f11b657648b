-- Static request attributes of every job.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT cluster, jid, min(submit_time) AS submit_time, min(start_time) AS start_time, min(timelimit) AS timelimit_min,
  min(nhosts) AS nhosts, min(ncores) AS ncores, min(account) AS account, min(queue) AS queue,
  count(DISTINCT account) AS n_accounts
FROM readings GROUP BY cluster, jid
