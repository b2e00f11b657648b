-- Job ids present in more than one cluster.
WITH readings AS (
  SELECT CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S' WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'Anvil' END AS cluster, * FROM telemetry
)
SELECT jid, list_sort(list(DISTINCT cluster)) AS clusters, CAST(count(DISTINCT cluster) AS INTEGER) AS n_clusters, count(*) AS n_readings
FROM readings GROUP BY jid HAVING count(DISTINCT cluster) >= 2
