-- Early-window summaries in long form, per job and signal.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
w AS (SELECT * FROM readings WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000),
l AS (SELECT cluster, jid, time, 'value_cpuuser' AS signal, value_cpuuser AS value FROM w UNION ALL SELECT cluster, jid, time, 'value_gpu' AS signal, value_gpu AS value FROM w UNION ALL SELECT cluster, jid, time, 'value_memused' AS signal, value_memused AS value FROM w UNION ALL SELECT cluster, jid, time, 'value_memused_minus_diskcache' AS signal, value_memused_minus_diskcache AS value FROM w UNION ALL SELECT cluster, jid, time, 'value_nfs' AS signal, value_nfs AS value FROM w UNION ALL SELECT cluster, jid, time, 'value_block' AS signal, value_block AS value FROM w)
SELECT cluster, jid, signal, count(value) AS n_valid,
  CASE WHEN isnan(avg(value)) THEN NULL ELSE avg(value) END AS mean, CASE WHEN isnan(max(value)) THEN NULL ELSE max(value) END AS max, CASE WHEN isnan(min(value)) THEN NULL ELSE min(value) END AS min,
  CASE WHEN isnan(stddev_samp(value)) THEN NULL ELSE stddev_samp(value) END AS std, CASE WHEN isnan(max(CASE WHEN value IS NOT NULL THEN {'t': time, 'v': value} END).v) THEN NULL ELSE max(CASE WHEN value IS NOT NULL THEN {'t': time, 'v': value} END).v END AS last, CASE WHEN isnan(regr_slope(value, epoch_us(time) / 1e6)) THEN NULL ELSE regr_slope(value, epoch_us(time) / 1e6) END AS slope
FROM l GROUP BY cluster, jid, signal
