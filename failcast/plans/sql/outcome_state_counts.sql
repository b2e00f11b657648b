-- Jobs and readings per cluster and final state.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
jobs AS (SELECT cluster, jid, min(exitcode) AS state, count(*) AS n FROM readings GROUP BY cluster, jid)
SELECT cluster, state, CASE WHEN state IS NULL THEN 'missing' WHEN state IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 'positive' WHEN state = 'COMPLETED' THEN 'negative' WHEN state = 'CANCELLED' THEN 'dropped' ELSE 'unknown' END AS state_class, count(*) AS n_jobs, CAST(sum(n) AS BIGINT) AS n_readings
FROM jobs GROUP BY cluster, state
