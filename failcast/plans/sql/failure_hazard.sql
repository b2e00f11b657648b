WITH jobs AS (
  SELECT CASE WHEN source_file LIKE '%\_S.parquet' ESCAPE '\' THEN 'S' WHEN source_file LIKE '%\_C.parquet' ESCAPE '\' THEN 'C' ELSE 'Anvil' END AS cluster, jid, min(start_time) AS start_time, coalesce(min(end_time), max("time")) AS stop,
    CASE WHEN min(end_time) IS NULL THEN NULL WHEN min(exitcode) IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 1 WHEN min(exitcode) = 'COMPLETED' THEN 0 END AS label
  FROM telemetry GROUP BY ALL
),
hours AS (
  SELECT cluster, (epoch_us(stop) - epoch_us(start_time)) // 3600000000 AS hour, count(*) AS n, count(*) FILTER (label = 1) AS n_failed,
    count(*) FILTER (label = 0) AS n_completed, count(*) FILTER (label IS NULL) AS n_censored
  FROM jobs WHERE stop >= start_time GROUP BY ALL
),
risk AS (SELECT a.*, (SELECT sum(b.n) FROM hours b WHERE b.cluster = a.cluster AND b.hour >= a.hour) AS at_risk FROM hours a),
steps AS (
  SELECT a.*, n_failed / at_risk * coalesce((
    SELECT product(1 - (b.n_failed + b.n_completed) / b.at_risk) FROM risk b WHERE b.cluster = a.cluster AND b.hour < a.hour), 1) AS failing
  FROM risk a
)
SELECT cluster, hour, CAST(at_risk AS BIGINT) AS n_at_risk, n_failed, n_completed, n_censored, n_failed / at_risk AS hazard,
  sum(failing) OVER (PARTITION BY cluster ORDER BY hour) AS failed_by_then
FROM steps
