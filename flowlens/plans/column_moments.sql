-- Count, mean and sample deviation of each measurement's values.
SELECT 'dur' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'spkts' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(spkts AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dpkts' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(dpkts AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sbytes' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(sbytes AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dbytes' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(dbytes AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'rate' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sttl' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(sttl AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dttl' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(dttl AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sload' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dload' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sloss' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(sloss AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dloss' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(dloss AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sinpkt' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dinpkt' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'tcprtt' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'smean' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(smean AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dmean' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(dmean AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'trans_depth' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(trans_depth AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'response_body_len' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(response_body_len AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'ct_srv_src' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(ct_srv_src AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'ct_dst_ltm' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(ct_dst_ltm AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'is_ftp_login' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM (SELECT CAST(is_ftp_login AS DOUBLE) AS v FROM train_flows)
