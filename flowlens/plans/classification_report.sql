-- Per-class precision, recall, F1 and support of the majority-per-combination
-- predictor, then accuracy, macro and weighted averages.
WITH c AS (
  SELECT proto, service, state, attack_cat, count(*) AS n FROM train_flows GROUP BY ALL
), p AS (
  SELECT proto, service, state, arg_min(attack_cat, (-n, attack_cat)) AS predicted
  FROM c GROUP BY ALL
), m AS (
  SELECT c.attack_cat AS actual, p.predicted, sum(c.n) AS row_count
  FROM c JOIN p ON c.proto IS NOT DISTINCT FROM p.proto AND c.service IS NOT DISTINCT FROM p.service
               AND c.state IS NOT DISTINCT FROM p.state
  GROUP BY ALL
), classes AS (
  SELECT actual AS class FROM m UNION SELECT predicted FROM m
), k AS (
  SELECT class,
         coalesce((SELECT sum(row_count) FROM m WHERE actual = class AND predicted = class), 0) AS correct,
         coalesce((SELECT sum(row_count) FROM m WHERE predicted = class), 0) AS guessed,
         coalesce((SELECT sum(row_count) FROM m WHERE actual = class), 0) AS support
  FROM classes
), r AS (
  SELECT class,
         CASE WHEN guessed = 0 THEN 0.0 ELSE correct / guessed END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall,
         support, correct
  FROM k
), f AS (
  SELECT class, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         support, correct
  FROM r
)
SELECT class, precision, recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support) FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM f
