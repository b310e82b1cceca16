-- 20 equal-width bins per measurement from min to max; the last bin holds
-- the max, a constant column spans its value +- 0.5.
WITH v AS (
SELECT 'dur' AS column_name, v FROM (SELECT CAST(CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'spkts' AS column_name, v FROM (SELECT CAST(spkts AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'dpkts' AS column_name, v FROM (SELECT CAST(dpkts AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'sbytes' AS column_name, v FROM (SELECT CAST(sbytes AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'dbytes' AS column_name, v FROM (SELECT CAST(dbytes AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'rate' AS column_name, v FROM (SELECT CAST(CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'sttl' AS column_name, v FROM (SELECT CAST(sttl AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'dttl' AS column_name, v FROM (SELECT CAST(dttl AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'sload' AS column_name, v FROM (SELECT CAST(CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'dload' AS column_name, v FROM (SELECT CAST(CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'sloss' AS column_name, v FROM (SELECT CAST(sloss AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'dloss' AS column_name, v FROM (SELECT CAST(dloss AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'sinpkt' AS column_name, v FROM (SELECT CAST(CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'dinpkt' AS column_name, v FROM (SELECT CAST(CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'tcprtt' AS column_name, v FROM (SELECT CAST(CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'smean' AS column_name, v FROM (SELECT CAST(smean AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'dmean' AS column_name, v FROM (SELECT CAST(dmean AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'trans_depth' AS column_name, v FROM (SELECT CAST(trans_depth AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'response_body_len' AS column_name, v FROM (SELECT CAST(response_body_len AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'ct_srv_src' AS column_name, v FROM (SELECT CAST(ct_srv_src AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'ct_dst_ltm' AS column_name, v FROM (SELECT CAST(ct_dst_ltm AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
UNION ALL
SELECT 'is_ftp_login' AS column_name, v FROM (SELECT CAST(is_ftp_login AS DOUBLE) AS v FROM train_flows) WHERE v IS NOT NULL
), r AS (
  SELECT column_name,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v GROUP BY column_name
), b AS (
  SELECT r.column_name, CAST(b.bin AS INTEGER) AS bin,
         lo + (b.bin - 1) * (hi - lo) / 20 AS lower, lo + b.bin * (hi - lo) / 20 AS upper
  FROM r, range(1, 21) AS b(bin)
), c AS (
  SELECT v.column_name,
         CAST(least(floor((v - lo) / ((hi - lo) / 20)) + 1, 20) AS INTEGER) AS bin, count(*) AS n
  FROM v JOIN r USING (column_name) GROUP BY ALL
)
SELECT b.column_name, b.bin, b.lower, b.upper, coalesce(c.n, 0) AS count
FROM b LEFT JOIN c USING (column_name, bin)
