-- Repeated rows and readings per cluster.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
),
rows_ AS (SELECT cluster, time, submit_time, start_time, end_time, timelimit, nhosts, ncores, account, queue, host, host_list, jid, unit, jobname, exitcode, username, value_cpuuser, value_gpu, value_memused, value_memused_minus_diskcache, value_nfs, value_block, source_file, count(*) AS c FROM readings GROUP BY ALL),
per AS (SELECT cluster, time, submit_time, start_time, end_time, timelimit, nhosts, ncores, account, queue, host, host_list, jid, unit, jobname, exitcode, username, value_cpuuser, value_gpu, value_memused, value_memused_minus_diskcache, value_nfs, value_block, sum(c) AS n, count(*) AS files FROM rows_ GROUP BY ALL)
SELECT cluster, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(files) AS BIGINT) AS n_distinct_rows, count(*) AS n_distinct_readings,
  count(DISTINCT CASE WHEN n > 1 THEN jid END) AS n_jobs_with_repeats
FROM per GROUP BY cluster
