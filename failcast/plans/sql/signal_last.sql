-- Last in-window value of every signal per scoring job.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM judge_telemetry
)
SELECT cluster, jid, CASE WHEN isnan(max(CASE WHEN value_cpuuser IS NOT NULL THEN {'t': time, 'v': value_cpuuser} END).v) THEN NULL ELSE max(CASE WHEN value_cpuuser IS NOT NULL THEN {'t': time, 'v': value_cpuuser} END).v END AS value_cpuuser_last, CASE WHEN isnan(max(CASE WHEN value_gpu IS NOT NULL THEN {'t': time, 'v': value_gpu} END).v) THEN NULL ELSE max(CASE WHEN value_gpu IS NOT NULL THEN {'t': time, 'v': value_gpu} END).v END AS value_gpu_last, CASE WHEN isnan(max(CASE WHEN value_memused IS NOT NULL THEN {'t': time, 'v': value_memused} END).v) THEN NULL ELSE max(CASE WHEN value_memused IS NOT NULL THEN {'t': time, 'v': value_memused} END).v END AS value_memused_last, CASE WHEN isnan(max(CASE WHEN value_memused_minus_diskcache IS NOT NULL THEN {'t': time, 'v': value_memused_minus_diskcache} END).v) THEN NULL ELSE max(CASE WHEN value_memused_minus_diskcache IS NOT NULL THEN {'t': time, 'v': value_memused_minus_diskcache} END).v END AS value_memused_minus_diskcache_last, CASE WHEN isnan(max(CASE WHEN value_nfs IS NOT NULL THEN {'t': time, 'v': value_nfs} END).v) THEN NULL ELSE max(CASE WHEN value_nfs IS NOT NULL THEN {'t': time, 'v': value_nfs} END).v END AS value_nfs_last, CASE WHEN isnan(max(CASE WHEN value_block IS NOT NULL THEN {'t': time, 'v': value_block} END).v) THEN NULL ELSE max(CASE WHEN value_block IS NOT NULL THEN {'t': time, 'v': value_block} END).v END AS value_block_last, max(time) AS last_time
FROM readings WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000 GROUP BY cluster, jid
