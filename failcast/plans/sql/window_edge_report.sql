-- Readings before start, in window, on and after the deadline per cluster.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT cluster, count(*) AS n_readings,
  count(*) FILTER (WHERE time IS NULL OR start_time IS NULL OR timelimit IS NULL) AS n_no_window,
  count(*) FILTER (WHERE (epoch_us(time) - epoch_us(start_time)) < 0 AND timelimit IS NOT NULL) AS n_before_start,
  count(*) FILTER (WHERE (epoch_us(time) - epoch_us(start_time)) <= timelimit * 6000000) AS n_in_window,
  count(*) FILTER (WHERE (epoch_us(time) - epoch_us(start_time)) = timelimit * 6000000) AS n_on_deadline,
  count(*) FILTER (WHERE (epoch_us(time) - epoch_us(start_time)) > timelimit * 6000000) AS n_after_deadline
FROM readings GROUP BY cluster
