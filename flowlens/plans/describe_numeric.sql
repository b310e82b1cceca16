-- Count, mean, sample std, min, interpolated quartiles and max per numeric
-- column, over non-missing values.
SELECT 'id' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(id AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sport' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(sport AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dsport' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(dsport AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dur' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(dur AS DOUBLE) END AS v FROM train_flows)
UNION ALL
SELECT 'spkts' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(spkts AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dpkts' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(dpkts AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sbytes' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(sbytes AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dbytes' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(dbytes AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'rate' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(rate AS DOUBLE) END AS v FROM train_flows)
UNION ALL
SELECT 'sttl' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(sttl AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dttl' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(dttl AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sload' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(sload AS DOUBLE) END AS v FROM train_flows)
UNION ALL
SELECT 'dload' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(dload AS DOUBLE) END AS v FROM train_flows)
UNION ALL
SELECT 'sloss' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(sloss AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dloss' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(dloss AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'sinpkt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(sinpkt AS DOUBLE) END AS v FROM train_flows)
UNION ALL
SELECT 'dinpkt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(dinpkt AS DOUBLE) END AS v FROM train_flows)
UNION ALL
SELECT 'tcprtt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(tcprtt AS DOUBLE) END AS v FROM train_flows)
UNION ALL
SELECT 'smean' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(smean AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'dmean' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(dmean AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'trans_depth' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(trans_depth AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'response_body_len' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(response_body_len AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'ct_srv_src' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(ct_srv_src AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'ct_dst_ltm' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(ct_dst_ltm AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'is_ftp_login' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(is_ftp_login AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'label' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(label AS DOUBLE) AS v FROM train_flows)
UNION ALL
SELECT 'proto_index' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST(proto_index AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(proto_index AS DOUBLE) END AS v FROM train_flows)
