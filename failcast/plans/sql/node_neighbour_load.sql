WITH readings AS (
  SELECT 'labelled' AS dataset, CASE WHEN source_file LIKE '%\_S.parquet' ESCAPE '\' THEN 'S' WHEN source_file LIKE '%\_C.parquet' ESCAPE '\' THEN 'C' ELSE 'Anvil' END AS cluster, jid, "time", start_time, timelimit, host, value_cpuuser, value_memused FROM telemetry
  UNION ALL
  SELECT 'scoring', CASE WHEN source_file LIKE '%\_S.parquet' ESCAPE '\' THEN 'S' WHEN source_file LIKE '%\_C.parquet' ESCAPE '\' THEN 'C' ELSE 'Anvil' END, jid, "time", start_time, timelimit, host, value_cpuuser, value_memused FROM judge_telemetry
),
jobs AS (
  SELECT dataset, cluster, jid, min(start_time) AS start_time, min(start_time) + to_microseconds(min(timelimit) * 6000000) AS deadline
  FROM readings GROUP BY ALL
),
nodes AS (
  SELECT DISTINCT dataset, cluster, jid, host, j.start_time, deadline
  FROM readings r JOIN jobs j USING (dataset, cluster, jid) WHERE host IS NOT NULL AND "time" <= deadline
),
met AS (
  SELECT n.dataset, n.cluster, n.jid, n.host, r.jid AS other, r.value_cpuuser, r.value_memused
  FROM nodes n JOIN readings r ON r.cluster = n.cluster AND r.host = n.host AND r.jid <> n.jid AND r."time" BETWEEN n.start_time AND n.deadline
),
load AS (
  SELECT dataset, cluster, jid, count(DISTINCT host) AS shared, count(DISTINCT other) AS others, avg(value_cpuuser) AS cpu, avg(value_memused) AS mem
  FROM met GROUP BY ALL
)
SELECT dataset, cluster, jid, n_nodes, coalesce(shared, 0) AS n_shared_nodes, coalesce(others, 0) AS n_neighbours,
  CASE WHEN NOT isnan(cpu) THEN cpu END AS neighbour_cpu_mean, CASE WHEN NOT isnan(mem) THEN mem END AS neighbour_memused_mean
FROM (SELECT dataset, cluster, jid, count(*) AS n_nodes FROM nodes GROUP BY ALL) LEFT JOIN load USING (dataset, cluster, jid)
