-- Readings per lag between file hour and reading hour.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT cluster, date_diff('hour', date_trunc('hour', time), strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(\d{4}-\d{2}-\d{2}T\d{2})', 1), '%Y-%m-%dT%H')) AS lag_hours, count(*) AS n_readings, count(DISTINCT jid) AS n_jobs
FROM readings GROUP BY 1, 2
