-- Rows and share of each attack class, null included, in both flow tables.
SELECT 'train_flows' AS table_name, attack_cat, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share
FROM train_flows GROUP BY attack_cat
UNION ALL
SELECT 'test_flows', attack_cat, count(*), count(*) / sum(count(*)) OVER ()
FROM test_flows GROUP BY attack_cat
