-- Each training flow as indicators over the vocabulary fitted on the
-- training flows (null a category of its own), with its class.
WITH d AS (
  SELECT DISTINCT 1 AS block, 'proto' AS column_name, proto AS category FROM train_flows
  UNION SELECT 2, 'service', service FROM train_flows
  UNION SELECT 3, 'state', state FROM train_flows
), v AS (
  SELECT row_number() OVER (ORDER BY block, category IS NULL, category) AS position, column_name, category
  FROM d
), hits AS (
  SELECT t.rowid AS rid,
         (SELECT position FROM v WHERE column_name = 'proto' AND category IS NOT DISTINCT FROM t.proto) AS p1,
         (SELECT position FROM v WHERE column_name = 'service' AND category IS NOT DISTINCT FROM t.service) AS p2,
         (SELECT position FROM v WHERE column_name = 'state' AND category IS NOT DISTINCT FROM t.state) AS p3,
         t.id, t.attack_cat
  FROM (SELECT row_number() OVER () AS rowid, id, proto, service, state, attack_cat FROM train_flows) t
)
SELECT id,
       list(CASE WHEN v.position IN (p1, p2, p3) THEN 1.0 ELSE 0.0 END ORDER BY v.position) AS features,
       attack_cat
FROM hits, v
GROUP BY rid, id, attack_cat, p1, p2, p3
