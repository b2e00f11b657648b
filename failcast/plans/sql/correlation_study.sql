-- Full ranking of features by absolute correlation with the label.
WITH lp AS (
  WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
  grouped AS (
  SELECT cluster, jid,
    min(exitcode) AS exitcode,
    min(start_time) AS start_time,
    min(submit_time) AS submit_time,
    min(timelimit) AS timelimit_min,
    min(nhosts) AS nhosts,
    min(ncores) AS ncores,
    min(account) AS account,
    min(queue) AS queue,
    count(*) AS n_rows_in_window,
    count(DISTINCT host) AS n_hosts_in_window,
    CASE WHEN isnan(avg(value_cpuuser)) THEN NULL ELSE avg(value_cpuuser) END AS value_cpuuser_mean,
    CASE WHEN isnan(max(value_cpuuser)) THEN NULL ELSE max(value_cpuuser) END AS value_cpuuser_max,
    CASE WHEN isnan(min(value_cpuuser)) THEN NULL ELSE min(value_cpuuser) END AS value_cpuuser_min,
    CASE WHEN isnan(stddev_samp(value_cpuuser)) THEN NULL ELSE stddev_samp(value_cpuuser) END AS value_cpuuser_std,
    CASE WHEN isnan(max(CASE WHEN value_cpuuser IS NOT NULL THEN {'t': time, 'v': value_cpuuser} END).v) THEN NULL ELSE max(CASE WHEN value_cpuuser IS NOT NULL THEN {'t': time, 'v': value_cpuuser} END).v END AS value_cpuuser_last,
    CASE WHEN isnan(regr_slope(value_cpuuser, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_cpuuser, epoch_us(time) / 1e6) END AS value_cpuuser_slope,
    CASE WHEN isnan(avg(value_gpu)) THEN NULL ELSE avg(value_gpu) END AS value_gpu_mean,
    CASE WHEN isnan(max(value_gpu)) THEN NULL ELSE max(value_gpu) END AS value_gpu_max,
    CASE WHEN isnan(min(value_gpu)) THEN NULL ELSE min(value_gpu) END AS value_gpu_min,
    CASE WHEN isnan(stddev_samp(value_gpu)) THEN NULL ELSE stddev_samp(value_gpu) END AS value_gpu_std,
    CASE WHEN isnan(max(CASE WHEN value_gpu IS NOT NULL THEN {'t': time, 'v': value_gpu} END).v) THEN NULL ELSE max(CASE WHEN value_gpu IS NOT NULL THEN {'t': time, 'v': value_gpu} END).v END AS value_gpu_last,
    CASE WHEN isnan(regr_slope(value_gpu, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_gpu, epoch_us(time) / 1e6) END AS value_gpu_slope,
    CASE WHEN isnan(avg(value_memused)) THEN NULL ELSE avg(value_memused) END AS value_memused_mean,
    CASE WHEN isnan(max(value_memused)) THEN NULL ELSE max(value_memused) END AS value_memused_max,
    CASE WHEN isnan(min(value_memused)) THEN NULL ELSE min(value_memused) END AS value_memused_min,
    CASE WHEN isnan(stddev_samp(value_memused)) THEN NULL ELSE stddev_samp(value_memused) END AS value_memused_std,
    CASE WHEN isnan(max(CASE WHEN value_memused IS NOT NULL THEN {'t': time, 'v': value_memused} END).v) THEN NULL ELSE max(CASE WHEN value_memused IS NOT NULL THEN {'t': time, 'v': value_memused} END).v END AS value_memused_last,
    CASE WHEN isnan(regr_slope(value_memused, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_memused, epoch_us(time) / 1e6) END AS value_memused_slope,
    CASE WHEN isnan(avg(value_memused_minus_diskcache)) THEN NULL ELSE avg(value_memused_minus_diskcache) END AS value_memused_minus_diskcache_mean,
    CASE WHEN isnan(max(value_memused_minus_diskcache)) THEN NULL ELSE max(value_memused_minus_diskcache) END AS value_memused_minus_diskcache_max,
    CASE WHEN isnan(min(value_memused_minus_diskcache)) THEN NULL ELSE min(value_memused_minus_diskcache) END AS value_memused_minus_diskcache_min,
    CASE WHEN isnan(stddev_samp(value_memused_minus_diskcache)) THEN NULL ELSE stddev_samp(value_memused_minus_diskcache) END AS value_memused_minus_diskcache_std,
    CASE WHEN isnan(max(CASE WHEN value_memused_minus_diskcache IS NOT NULL THEN {'t': time, 'v': value_memused_minus_diskcache} END).v) THEN NULL ELSE max(CASE WHEN value_memused_minus_diskcache IS NOT NULL THEN {'t': time, 'v': value_memused_minus_diskcache} END).v END AS value_memused_minus_diskcache_last,
    CASE WHEN isnan(regr_slope(value_memused_minus_diskcache, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_memused_minus_diskcache, epoch_us(time) / 1e6) END AS value_memused_minus_diskcache_slope,
    CASE WHEN isnan(avg(value_nfs)) THEN NULL ELSE avg(value_nfs) END AS value_nfs_mean,
    CASE WHEN isnan(max(value_nfs)) THEN NULL ELSE max(value_nfs) END AS value_nfs_max,
    CASE WHEN isnan(min(value_nfs)) THEN NULL ELSE min(value_nfs) END AS value_nfs_min,
    CASE WHEN isnan(stddev_samp(value_nfs)) THEN NULL ELSE stddev_samp(value_nfs) END AS value_nfs_std,
    CASE WHEN isnan(max(CASE WHEN value_nfs IS NOT NULL THEN {'t': time, 'v': value_nfs} END).v) THEN NULL ELSE max(CASE WHEN value_nfs IS NOT NULL THEN {'t': time, 'v': value_nfs} END).v END AS value_nfs_last,
    CASE WHEN isnan(regr_slope(value_nfs, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_nfs, epoch_us(time) / 1e6) END AS value_nfs_slope,
    CASE WHEN isnan(avg(value_block)) THEN NULL ELSE avg(value_block) END AS value_block_mean,
    CASE WHEN isnan(max(value_block)) THEN NULL ELSE max(value_block) END AS value_block_max,
    CASE WHEN isnan(min(value_block)) THEN NULL ELSE min(value_block) END AS value_block_min,
    CASE WHEN isnan(stddev_samp(value_block)) THEN NULL ELSE stddev_samp(value_block) END AS value_block_std,
    CASE WHEN isnan(max(CASE WHEN value_block IS NOT NULL THEN {'t': time, 'v': value_block} END).v) THEN NULL ELSE max(CASE WHEN value_block IS NOT NULL THEN {'t': time, 'v': value_block} END).v END AS value_block_last,
    CASE WHEN isnan(regr_slope(value_block, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value_block, epoch_us(time) / 1e6) END AS value_block_slope
  FROM readings
  WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000 AND exitcode IS NOT NULL AND exitcode <> 'CANCELLED'
  GROUP BY cluster, jid
)
  SELECT * EXCLUDE (label, wait_time_sec), label, wait_time_sec FROM (SELECT *, CAST(CASE WHEN exitcode IN ('FAILED', 'TIMEOUT', 'NODE_FAIL') THEN 1 WHEN exitcode IN ('COMPLETED') THEN 0 END AS INTEGER) AS label, (epoch_us(start_time) - epoch_us(submit_time)) / 1e6 AS wait_time_sec FROM grouped) WHERE label IS NOT NULL
),
l AS (SELECT cluster, label, 'timelimit_min' AS feature, CAST(timelimit_min AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'nhosts' AS feature, CAST(nhosts AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'ncores' AS feature, CAST(ncores AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'n_rows_in_window' AS feature, CAST(n_rows_in_window AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'n_hosts_in_window' AS feature, CAST(n_hosts_in_window AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_cpuuser_mean' AS feature, CAST(value_cpuuser_mean AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_cpuuser_max' AS feature, CAST(value_cpuuser_max AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_cpuuser_min' AS feature, CAST(value_cpuuser_min AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_cpuuser_std' AS feature, CAST(value_cpuuser_std AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_cpuuser_last' AS feature, CAST(value_cpuuser_last AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_cpuuser_slope' AS feature, CAST(value_cpuuser_slope AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_gpu_mean' AS feature, CAST(value_gpu_mean AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_gpu_max' AS feature, CAST(value_gpu_max AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_gpu_min' AS feature, CAST(value_gpu_min AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_gpu_std' AS feature, CAST(value_gpu_std AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_gpu_last' AS feature, CAST(value_gpu_last AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_gpu_slope' AS feature, CAST(value_gpu_slope AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_mean' AS feature, CAST(value_memused_mean AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_max' AS feature, CAST(value_memused_max AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_min' AS feature, CAST(value_memused_min AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_std' AS feature, CAST(value_memused_std AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_last' AS feature, CAST(value_memused_last AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_slope' AS feature, CAST(value_memused_slope AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_minus_diskcache_mean' AS feature, CAST(value_memused_minus_diskcache_mean AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_minus_diskcache_max' AS feature, CAST(value_memused_minus_diskcache_max AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_minus_diskcache_min' AS feature, CAST(value_memused_minus_diskcache_min AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_minus_diskcache_std' AS feature, CAST(value_memused_minus_diskcache_std AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_minus_diskcache_last' AS feature, CAST(value_memused_minus_diskcache_last AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_memused_minus_diskcache_slope' AS feature, CAST(value_memused_minus_diskcache_slope AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_nfs_mean' AS feature, CAST(value_nfs_mean AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_nfs_max' AS feature, CAST(value_nfs_max AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_nfs_min' AS feature, CAST(value_nfs_min AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_nfs_std' AS feature, CAST(value_nfs_std AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_nfs_last' AS feature, CAST(value_nfs_last AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_nfs_slope' AS feature, CAST(value_nfs_slope AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_block_mean' AS feature, CAST(value_block_mean AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_block_max' AS feature, CAST(value_block_max AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_block_min' AS feature, CAST(value_block_min AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_block_std' AS feature, CAST(value_block_std AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_block_last' AS feature, CAST(value_block_last AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'value_block_slope' AS feature, CAST(value_block_slope AS DOUBLE) AS value FROM lp UNION ALL SELECT cluster, label, 'wait_time_sec' AS feature, CAST(wait_time_sec AS DOUBLE) AS value FROM lp),
stats AS (
  SELECT cluster, feature, count(*) AS n_rows, count(value) AS n_valid, coalesce(min(value) < max(value), false) AS varies,
    covar_samp(value, CASE WHEN value IS NOT NULL THEN label END) AS c,
    stddev_samp(value) AS sx, stddev_samp(CASE WHEN value IS NOT NULL THEN label END) AS sy
  FROM l GROUP BY cluster, feature
),
ranked AS (
  SELECT cluster, feature, CASE WHEN sy > 0 THEN c / (sx * sy) END AS corr_with_label, n_valid, n_valid / n_rows AS coverage
  FROM stats WHERE n_valid >= 30 AND varies
),
ranking AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster ORDER BY round(abs(corr_with_label), 12) DESC NULLS LAST, feature ASC) AS INTEGER) AS rank
  FROM ranked
)
SELECT * FROM ranking
