-- Sorted distinct values per block (proto, service, state), null last,
-- with 1-based positions over all blocks.
WITH d AS (
  SELECT DISTINCT 1 AS block, 'proto' AS column_name, proto AS category FROM train_flows
  UNION SELECT 2, 'service', service FROM train_flows
  UNION SELECT 3, 'state', state FROM train_flows
)
SELECT CAST(row_number() OVER (ORDER BY block, category IS NULL, category) AS INTEGER) AS position,
       column_name, category, column_name || '_' || coalesce(category, 'None') AS feature
FROM d
