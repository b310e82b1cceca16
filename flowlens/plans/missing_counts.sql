-- Null, or NaN in float columns, per column.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'stime' AS column_name, count(*) FILTER (WHERE stime IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'srcip' AS column_name, count(*) FILTER (WHERE srcip IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'sport' AS column_name, count(*) FILTER (WHERE sport IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dstip' AS column_name, count(*) FILTER (WHERE dstip IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dsport' AS column_name, count(*) FILTER (WHERE dsport IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'proto' AS column_name, count(*) FILTER (WHERE proto IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'service' AS column_name, count(*) FILTER (WHERE service IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dur' AS column_name, count(*) FILTER (WHERE (dur IS NULL OR lower(CAST(dur AS VARCHAR)) = 'nan')) AS missing FROM train_flows
UNION ALL
SELECT 'spkts' AS column_name, count(*) FILTER (WHERE spkts IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dpkts' AS column_name, count(*) FILTER (WHERE dpkts IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'sbytes' AS column_name, count(*) FILTER (WHERE sbytes IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dbytes' AS column_name, count(*) FILTER (WHERE dbytes IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'rate' AS column_name, count(*) FILTER (WHERE (rate IS NULL OR lower(CAST(rate AS VARCHAR)) = 'nan')) AS missing FROM train_flows
UNION ALL
SELECT 'sttl' AS column_name, count(*) FILTER (WHERE sttl IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dttl' AS column_name, count(*) FILTER (WHERE dttl IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'sload' AS column_name, count(*) FILTER (WHERE (sload IS NULL OR lower(CAST(sload AS VARCHAR)) = 'nan')) AS missing FROM train_flows
UNION ALL
SELECT 'dload' AS column_name, count(*) FILTER (WHERE (dload IS NULL OR lower(CAST(dload AS VARCHAR)) = 'nan')) AS missing FROM train_flows
UNION ALL
SELECT 'sloss' AS column_name, count(*) FILTER (WHERE sloss IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dloss' AS column_name, count(*) FILTER (WHERE dloss IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'sinpkt' AS column_name, count(*) FILTER (WHERE (sinpkt IS NULL OR lower(CAST(sinpkt AS VARCHAR)) = 'nan')) AS missing FROM train_flows
UNION ALL
SELECT 'dinpkt' AS column_name, count(*) FILTER (WHERE (dinpkt IS NULL OR lower(CAST(dinpkt AS VARCHAR)) = 'nan')) AS missing FROM train_flows
UNION ALL
SELECT 'tcprtt' AS column_name, count(*) FILTER (WHERE (tcprtt IS NULL OR lower(CAST(tcprtt AS VARCHAR)) = 'nan')) AS missing FROM train_flows
UNION ALL
SELECT 'smean' AS column_name, count(*) FILTER (WHERE smean IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'dmean' AS column_name, count(*) FILTER (WHERE dmean IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'trans_depth' AS column_name, count(*) FILTER (WHERE trans_depth IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'response_body_len' AS column_name, count(*) FILTER (WHERE response_body_len IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'ct_srv_src' AS column_name, count(*) FILTER (WHERE ct_srv_src IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'ct_dst_ltm' AS column_name, count(*) FILTER (WHERE ct_dst_ltm IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'is_ftp_login' AS column_name, count(*) FILTER (WHERE is_ftp_login IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'attack_cat' AS column_name, count(*) FILTER (WHERE attack_cat IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'label' AS column_name, count(*) FILTER (WHERE label IS NULL) AS missing FROM train_flows
UNION ALL
SELECT 'proto_index' AS column_name, count(*) FILTER (WHERE (proto_index IS NULL OR lower(CAST(proto_index AS VARCHAR)) = 'nan')) AS missing FROM train_flows
