-- Required ids assembled with the stand-in score.
WITH req AS (
  SELECT DISTINCT row_id,
    CASE WHEN starts_with(row_id, 'Anvil_') THEN 'Anvil' WHEN starts_with(row_id, 'S_') THEN 'S' WHEN starts_with(row_id, 'C_') THEN 'C' END AS cluster
  FROM required_ids
),
up AS (
  WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM judge_telemetry
),
  grouped AS (
  SELECT cluster, jid,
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
  WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000 AND TRUE
  GROUP BY cluster, jid
)
  SELECT *, (epoch_us(start_time) - epoch_us(submit_time)) / 1e6 AS wait_time_sec FROM grouped
),
lp AS (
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
parts AS (
  WITH flagged AS (
    SELECT lp.*,
      coalesce(lp.start_time BETWEEN CAST(r.train_start AS TIMESTAMP) AND CAST(r.train_end AS TIMESTAMP), false) AS in_train,
      coalesce(lp.start_time BETWEEN CAST(r.val_start AS TIMESTAMP) AND CAST(r.val_end AS TIMESTAMP), false) AS in_val,
      CAST(r.train_end AS TIMESTAMP) - INTERVAL 60 DAY AS cutoff
    FROM lp LEFT JOIN split_ranges r ON lp.cluster = r.cluster
  ),
  gate AS (
    SELECT r.cluster,
      CASE WHEN count(*) FILTER (WHERE f.in_val AND f.start_time IS NOT NULL) >= 500
            AND count(DISTINCT f.label) FILTER (WHERE f.in_val AND f.start_time IS NOT NULL) = 2
           THEN 'official' ELSE 'fallback' END AS source
    FROM split_ranges r LEFT JOIN flagged f ON f.cluster = r.cluster
    GROUP BY r.cluster
  )
  SELECT f.* EXCLUDE (in_train, in_val, cutoff), g.source,
    CASE WHEN f.start_time IS NULL THEN 'no_start'
         WHEN f.in_train AND g.source = 'official' THEN 'train'
         WHEN f.in_train AND f.start_time > f.cutoff THEN 'val'
         WHEN f.in_train THEN 'train'
         WHEN f.in_val AND g.source = 'official' THEN 'val'
         WHEN f.in_val THEN 'discarded'
         ELSE 'unassigned' END AS part
  FROM flagged f LEFT JOIN gate g ON f.cluster = g.cluster
),
split AS (SELECT * EXCLUDE (part), part AS split FROM parts WHERE part IN ('train', 'val')),
rates AS (
  SELECT r.cluster, count(s.jid) AS n_train, count(s.jid) FILTER (WHERE s.label = 1) AS n_pos,
    CASE WHEN count(s.jid) > 0 THEN (count(s.jid) FILTER (WHERE s.label = 1)) / count(s.jid) END AS base_rate
  FROM split_ranges r LEFT JOIN (SELECT * FROM split WHERE split = 'train') s ON s.cluster = r.cluster
  GROUP BY r.cluster
),
sc AS (SELECT cluster || '_' || jid AS row_id, ((n_rows_in_window * 7 + coalesce(ncores, 0)) % 100) / 100.0 AS score FROM up),
preds AS (
  SELECT req.row_id, coalesce(sc.score, rates.base_rate) AS failure_probability
  FROM req LEFT JOIN sc ON sc.row_id = req.row_id LEFT JOIN rates ON rates.cluster = req.cluster
  WHERE req.cluster IS NOT NULL
)
SELECT * FROM preds
