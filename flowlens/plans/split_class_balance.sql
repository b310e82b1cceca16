-- Rows of each attack class on both sides of the id-hash split.
WITH s AS (
  SELECT attack_cat, substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) < '33333333' AS is_test
  FROM train_flows
)
SELECT attack_cat, count(*) AS total_rows, count(*) FILTER (WHERE NOT is_test) AS train_rows,
       count(*) FILTER (WHERE is_test) AS test_rows,
       count(*) FILTER (WHERE is_test) / count(*) AS test_share
FROM s GROUP BY attack_cat
