-- Earliest and latest start and distinct submissions per job id.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT cluster, jid, min(start_time) AS min_start, max(start_time) AS max_start,
  count(DISTINCT submit_time) AS n_distinct_submits,
  CAST(date_diff('day', CAST(min(start_time) AS DATE), CAST(max(start_time) AS DATE)) AS INTEGER) AS span_days,
  coalesce(date_diff('day', CAST(min(start_time) AS DATE), CAST(max(start_time) AS DATE)) > 2, false) AS suspicious
FROM readings GROUP BY cluster, jid
