-- Earlier finished peers (same cluster, account, queue, cores) and their lower-median run time per job.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, *
  FROM telemetry
),
jobs AS (
  SELECT cluster, jid, min(account) AS account, min(queue) AS queue, min(ncores) AS ncores,
    min(start_time) AS start_time, min(end_time) AS end_time,
    (epoch_us(min(end_time)) - epoch_us(min(start_time))) / 60000000.0 AS runtime_min
  FROM readings GROUP BY cluster, jid
)
SELECT j.cluster, j.jid, j.start_time, count(p.jid) AS n_history, quantile_disc(p.runtime_min, 0.5) AS typical_runtime_min
FROM jobs j
LEFT JOIN jobs p
  ON p.cluster = j.cluster AND p.account = j.account AND p.queue = j.queue AND p.ncores = j.ncores
 AND p.jid <> j.jid AND p.end_time < j.start_time AND p.runtime_min IS NOT NULL
WHERE j.start_time IS NOT NULL
GROUP BY j.cluster, j.jid, j.start_time
