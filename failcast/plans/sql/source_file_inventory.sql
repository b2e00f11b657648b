-- One row per hourly source file.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT source_file, cluster, strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(\d{4}-\d{2}-\d{2}T\d{2})', 1), '%Y-%m-%dT%H') AS file_hour, CAST(length(source_file) - length(replace(source_file, '/', '')) AS INTEGER) AS depth,
  count(*) AS n_rows, count(DISTINCT jid) AS n_jobs, min(time) AS min_time, max(time) AS max_time
FROM readings GROUP BY source_file, cluster
