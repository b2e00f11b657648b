-- In-window trend of every signal per scoring job.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM judge_telemetry
)
SELECT cluster, jid, CASE WHEN isnan(regr_slope(value_cpuuser, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_cpuuser, epoch_us(time) / 1e6) END AS value_cpuuser_slope, CASE WHEN isnan(regr_slope(value_gpu, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_gpu, epoch_us(time) / 1e6) END AS value_gpu_slope, CASE WHEN isnan(regr_slope(value_memused, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_memused, epoch_us(time) / 1e6) END AS value_memused_slope, CASE WHEN isnan(regr_slope(value_memused_minus_diskcache, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_memused_minus_diskcache, epoch_us(time) / 1e6) END AS value_memused_minus_diskcache_slope, CASE WHEN isnan(regr_slope(value_nfs, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_nfs, epoch_us(time) / 1e6) END AS value_nfs_slope, CASE WHEN isnan(regr_slope(value_block, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_block, epoch_us(time) / 1e6) END AS value_block_slope
FROM readings WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000 GROUP BY cluster, jid
