-- Labelled readings inside the 10% early window.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT cluster, time, submit_time, start_time, end_time, timelimit, nhosts, ncores, account, queue, host, host_list, jid, unit, jobname, exitcode, username, value_cpuuser, value_gpu, value_memused, value_memused_minus_diskcache, value_nfs, value_block, source_file FROM readings WHERE epoch_us(time) - epoch_us(start_time) <= timelimit * 6000000
