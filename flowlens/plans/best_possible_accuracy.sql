-- Accuracy ceiling of any classifier that sees only proto, service, state.
WITH c AS (
  SELECT proto, service, state, attack_cat, count(*) AS n FROM train_flows GROUP BY ALL
), g AS (
  SELECT max(n) AS top, sum(n) AS rows FROM c GROUP BY proto, service, state
), k AS (
  SELECT sum(n) AS rows FROM c GROUP BY attack_cat
)
SELECT (SELECT sum(rows) FROM g) AS row_count, (SELECT count(*) FROM g) AS groups,
       (SELECT sum(top) FROM g) / (SELECT sum(rows) FROM g) AS best_accuracy,
       (SELECT max(rows) FROM k) / (SELECT sum(rows) FROM g) AS majority_share
