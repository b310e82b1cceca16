-- Categorical values of the test flows that the training flows never carry.
WITH t AS (
  SELECT 'proto' AS column_name, proto AS category FROM test_flows
  UNION ALL SELECT 'service', service FROM test_flows
  UNION ALL SELECT 'state', state FROM test_flows
), s AS (
  SELECT DISTINCT 'proto' AS column_name, proto AS category FROM train_flows
  UNION SELECT 'service', service FROM train_flows
  UNION SELECT 'state', state FROM train_flows
)
SELECT column_name, category, count(*) AS test_rows,
       count(*) / (SELECT count(*) FROM test_flows) AS share
FROM t
WHERE category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.column_name = t.column_name AND s.category = t.category)
GROUP BY ALL
