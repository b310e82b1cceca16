-- The configured feature list against the vocabulary fitted on training.
WITH d AS (
  SELECT DISTINCT 1 AS block, 'proto' AS column_name, proto AS category FROM train_flows
  UNION SELECT 2, 'service', service FROM train_flows
  UNION SELECT 3, 'state', state FROM train_flows
), v AS (
  SELECT column_name || '_' || coalesce(category, 'None') AS feature,
         CAST(row_number() OVER (ORDER BY block, category IS NULL, category) AS INTEGER) AS vocabulary_position
  FROM d
)
SELECT coalesce(c.feature, v.feature) AS feature, c.position AS catalog_position, v.vocabulary_position,
       CASE WHEN c.position IS NOT NULL AND v.vocabulary_position IS NOT NULL THEN 'both'
            WHEN c.position IS NOT NULL THEN 'catalog_only' ELSE 'vocabulary_only' END AS status,
       coalesce(c.position = v.vocabulary_position, false) AS same_position
FROM feature_catalog c FULL OUTER JOIN v ON c.feature = v.feature
