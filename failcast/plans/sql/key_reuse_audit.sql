-- Per cluster: job ids, ids reused over more than two days, widest span.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
spans AS (
  SELECT cluster, jid, date_diff('day', CAST(min(start_time) AS DATE), CAST(max(start_time) AS DATE)) AS span
  FROM readings GROUP BY cluster, jid
)
SELECT cluster, count(*) AS total_jobs, count(*) FILTER (WHERE span > 2) AS suspicious_jobs,
  CAST(max(span) AS BIGINT) AS max_span_days, count(*) FILTER (WHERE span > 2) = 0 AS safe
FROM spans GROUP BY cluster
