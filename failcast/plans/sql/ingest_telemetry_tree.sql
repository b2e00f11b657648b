-- Every labelled reading with its cluster from the file name.
SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, time, submit_time, start_time, end_time, timelimit, nhosts, ncores, account, queue, host, host_list, jid, unit, jobname, exitcode, username, value_cpuuser, value_gpu, value_memused, value_memused_minus_diskcache, value_nfs, value_block, source_file FROM telemetry
