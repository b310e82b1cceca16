-- Truth against the majority class of each (proto, service, state)
-- combination, ties to the smallest class.
WITH c AS (
  SELECT proto, service, state, attack_cat, count(*) AS n FROM train_flows GROUP BY ALL
), p AS (
  SELECT proto, service, state, arg_min(attack_cat, (-n, attack_cat)) AS predicted
  FROM c GROUP BY ALL
)
SELECT c.attack_cat AS actual, p.predicted, sum(c.n) AS row_count
FROM c JOIN p ON c.proto IS NOT DISTINCT FROM p.proto AND c.service IS NOT DISTINCT FROM p.service
             AND c.state IS NOT DISTINCT FROM p.state
GROUP BY ALL
