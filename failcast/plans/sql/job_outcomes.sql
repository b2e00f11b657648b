-- Final state, state class and label of every labelled job.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
jobs AS (SELECT cluster, jid, min(exitcode) AS exitcode FROM readings GROUP BY cluster, jid)
SELECT cluster, jid, exitcode, CASE WHEN exitcode IS NULL THEN 'missing' WHEN exitcode IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 'positive' WHEN exitcode = 'COMPLETED' THEN 'negative' WHEN exitcode = 'CANCELLED' THEN 'dropped' ELSE 'unknown' END AS state_class,
  CAST(CASE WHEN exitcode IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 1 WHEN exitcode = 'COMPLETED' THEN 0 END AS INTEGER) AS label
FROM jobs
