-- Frequency rank of every proto, service and state value; ties by code
-- points, null ranked after every non-null value.
WITH cnt AS (
  SELECT 'proto' AS column_name, proto AS value, count(*) AS row_count FROM train_flows GROUP BY ALL
  UNION ALL SELECT 'service', service, count(*) FROM train_flows GROUP BY ALL
  UNION ALL SELECT 'state', state, count(*) FROM train_flows GROUP BY ALL
)
SELECT column_name, value,
       CAST(CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name)
                 ELSE row_number() OVER (PARTITION BY column_name
                                         ORDER BY value IS NULL, row_count DESC, value) - 1
            END AS DOUBLE) AS category_index,
       row_count
FROM cnt
