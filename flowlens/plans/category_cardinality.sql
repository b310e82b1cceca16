-- Distinct values, nulls and the commonest value (ties to the smallest) per
-- text column of the training flows.
WITH v AS (
  UNPIVOT (SELECT srcip, dstip, proto, service, state, attack_cat FROM train_flows)
  ON srcip, dstip, proto, service, state, attack_cat
  INTO NAME column_name VALUE value
), c AS (
  SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL
), nulls AS (
  SELECT 'srcip' AS column_name, count(*) FILTER (WHERE srcip IS NULL) AS null_rows FROM train_flows
  UNION ALL SELECT 'dstip', count(*) FILTER (WHERE dstip IS NULL) FROM train_flows
  UNION ALL SELECT 'proto', count(*) FILTER (WHERE proto IS NULL) FROM train_flows
  UNION ALL SELECT 'service', count(*) FILTER (WHERE service IS NULL) FROM train_flows
  UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM train_flows
  UNION ALL SELECT 'attack_cat', count(*) FILTER (WHERE attack_cat IS NULL) FROM train_flows
), top AS (
  SELECT column_name, count(*) AS distinct_values,
         arg_min(value, (-n, value)) AS top_value, max(n) AS top_rows
  FROM c GROUP BY column_name
)
SELECT nulls.column_name, coalesce(distinct_values, 0) AS distinct_values, null_rows,
       top_value, top_rows
FROM nulls LEFT JOIN top USING (column_name)
