-- Required rows and distinct ids per cluster prefix.
SELECT
  CASE WHEN starts_with(row_id, 'Anvil_') THEN 'Anvil' WHEN starts_with(row_id, 'S_') THEN 'S' WHEN starts_with(row_id, 'C_') THEN 'C' END AS cluster,
  count(*) AS n_rows, count(DISTINCT row_id) AS n_ids
FROM required_ids GROUP BY 1
