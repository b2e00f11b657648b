-- Every started job with its user's jobs that ended before it started.
WITH past AS (
  SELECT cluster, jid, min(username) AS username, min(start_time) AS start_time, min(end_time) AS end_time, CAST(CASE WHEN min(exitcode) IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 1 WHEN min(exitcode) = 'COMPLETED' THEN 0 END AS INTEGER) AS label
  FROM (SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry) GROUP BY cluster, jid
),
fresh AS (
  SELECT cluster, jid, min(username) AS username, min(start_time) AS start_time
  FROM (SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM judge_telemetry) GROUP BY cluster, jid
),
started AS (
  SELECT 'labelled' AS dataset, cluster, jid, username, start_time FROM past WHERE start_time IS NOT NULL
  UNION ALL SELECT 'scoring', cluster, jid, username, start_time FROM fresh WHERE start_time IS NOT NULL
)
SELECT s.dataset, s.cluster, s.jid, s.start_time, count(p.jid) AS n_earlier, count(*) FILTER (WHERE p.label = 1) AS n_earlier_failed,
  CASE WHEN count(p.jid) > 0 THEN count(*) FILTER (WHERE p.label = 1) / count(p.jid) END AS failure_share,
  max(CASE WHEN p.jid IS NOT NULL THEN {'t': p.end_time, 'l': p.label} END).l AS last_failed
FROM started s LEFT JOIN past p ON p.cluster = s.cluster AND p.username = s.username AND p.jid <> s.jid AND p.label IS NOT NULL AND p.end_time < s.start_time
GROUP BY ALL
