-- Jobs and failures per node, with the lift over the cluster's own failure rate.
WITH readings AS (SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry),
jobs AS (SELECT cluster, jid, min(exitcode) AS exitcode, CAST(CASE WHEN min(exitcode) IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 1 WHEN min(exitcode) = 'COMPLETED' THEN 0 END AS INTEGER) AS label FROM readings GROUP BY cluster, jid),
labelled AS (SELECT * FROM jobs WHERE label IS NOT NULL),
rates AS (SELECT cluster, avg(label) AS rate FROM labelled GROUP BY cluster),
placed AS (SELECT DISTINCT cluster, jid, host FROM readings WHERE host IS NOT NULL)
SELECT cluster, host, count(*) AS n_jobs, count(*) FILTER (WHERE label = 1) AS n_failed,
  count(*) FILTER (WHERE exitcode = 'NODE_FAIL') AS n_node_fail, avg(label) AS failure_rate, avg(label) / nullif(any_value(rate), 0) AS lift
FROM placed JOIN labelled USING (cluster, jid) JOIN rates USING (cluster)
GROUP BY cluster, host
