-- Drop the stale index, fill means, de-duplicate, filter three-sigma
-- outliers column by column, then index categories by frequency.
WITH m AS (
  SELECT avg(CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END) AS m_dur,
       avg(spkts) AS m_spkts,
       avg(dpkts) AS m_dpkts,
       avg(sbytes) AS m_sbytes,
       avg(dbytes) AS m_dbytes,
       avg(CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END) AS m_rate,
       avg(sttl) AS m_sttl,
       avg(dttl) AS m_dttl,
       avg(CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END) AS m_sload,
       avg(CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END) AS m_dload,
       avg(sloss) AS m_sloss,
       avg(dloss) AS m_dloss,
       avg(CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END) AS m_sinpkt,
       avg(CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END) AS m_dinpkt,
       avg(CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END) AS m_tcprtt,
       avg(smean) AS m_smean,
       avg(dmean) AS m_dmean,
       avg(trans_depth) AS m_trans_depth,
       avg(response_body_len) AS m_response_body_len,
       avg(ct_srv_src) AS m_ct_srv_src,
       avg(ct_dst_ltm) AS m_ct_dst_ltm,
       avg(is_ftp_login) AS m_is_ftp_login
  FROM train_flows
), f AS (
  SELECT id,
         stime,
         srcip,
         sport,
         dstip,
         dsport,
         proto,
         service,
         state,
         CASE WHEN (dur IS NULL OR lower(CAST(dur AS VARCHAR)) = 'nan') AND m_dur IS NOT NULL THEN m_dur ELSE dur END AS dur,
         CASE WHEN (spkts IS NULL) AND m_spkts IS NOT NULL THEN CAST(trunc(m_spkts) AS INTEGER) ELSE spkts END AS spkts,
         CASE WHEN (dpkts IS NULL) AND m_dpkts IS NOT NULL THEN CAST(trunc(m_dpkts) AS INTEGER) ELSE dpkts END AS dpkts,
         CASE WHEN (sbytes IS NULL) AND m_sbytes IS NOT NULL THEN CAST(trunc(m_sbytes) AS BIGINT) ELSE sbytes END AS sbytes,
         CASE WHEN (dbytes IS NULL) AND m_dbytes IS NOT NULL THEN CAST(trunc(m_dbytes) AS BIGINT) ELSE dbytes END AS dbytes,
         CASE WHEN (rate IS NULL OR lower(CAST(rate AS VARCHAR)) = 'nan') AND m_rate IS NOT NULL THEN m_rate ELSE rate END AS rate,
         CASE WHEN (sttl IS NULL) AND m_sttl IS NOT NULL THEN CAST(trunc(m_sttl) AS SMALLINT) ELSE sttl END AS sttl,
         CASE WHEN (dttl IS NULL) AND m_dttl IS NOT NULL THEN CAST(trunc(m_dttl) AS SMALLINT) ELSE dttl END AS dttl,
         CASE WHEN (sload IS NULL OR lower(CAST(sload AS VARCHAR)) = 'nan') AND m_sload IS NOT NULL THEN m_sload ELSE sload END AS sload,
         CASE WHEN (dload IS NULL OR lower(CAST(dload AS VARCHAR)) = 'nan') AND m_dload IS NOT NULL THEN m_dload ELSE dload END AS dload,
         CASE WHEN (sloss IS NULL) AND m_sloss IS NOT NULL THEN CAST(trunc(m_sloss) AS INTEGER) ELSE sloss END AS sloss,
         CASE WHEN (dloss IS NULL) AND m_dloss IS NOT NULL THEN CAST(trunc(m_dloss) AS INTEGER) ELSE dloss END AS dloss,
         CASE WHEN (sinpkt IS NULL OR lower(CAST(sinpkt AS VARCHAR)) = 'nan') AND m_sinpkt IS NOT NULL THEN m_sinpkt ELSE sinpkt END AS sinpkt,
         CASE WHEN (dinpkt IS NULL OR lower(CAST(dinpkt AS VARCHAR)) = 'nan') AND m_dinpkt IS NOT NULL THEN m_dinpkt ELSE dinpkt END AS dinpkt,
         CASE WHEN (tcprtt IS NULL OR lower(CAST(tcprtt AS VARCHAR)) = 'nan') AND m_tcprtt IS NOT NULL THEN m_tcprtt ELSE tcprtt END AS tcprtt,
         CASE WHEN (smean IS NULL) AND m_smean IS NOT NULL THEN CAST(trunc(m_smean) AS INTEGER) ELSE smean END AS smean,
         CASE WHEN (dmean IS NULL) AND m_dmean IS NOT NULL THEN CAST(trunc(m_dmean) AS INTEGER) ELSE dmean END AS dmean,
         CASE WHEN (trans_depth IS NULL) AND m_trans_depth IS NOT NULL THEN CAST(trunc(m_trans_depth) AS INTEGER) ELSE trans_depth END AS trans_depth,
         CASE WHEN (response_body_len IS NULL) AND m_response_body_len IS NOT NULL THEN CAST(trunc(m_response_body_len) AS BIGINT) ELSE response_body_len END AS response_body_len,
         CASE WHEN (ct_srv_src IS NULL) AND m_ct_srv_src IS NOT NULL THEN CAST(trunc(m_ct_srv_src) AS INTEGER) ELSE ct_srv_src END AS ct_srv_src,
         CASE WHEN (ct_dst_ltm IS NULL) AND m_ct_dst_ltm IS NOT NULL THEN CAST(trunc(m_ct_dst_ltm) AS INTEGER) ELSE ct_dst_ltm END AS ct_dst_ltm,
         CASE WHEN (is_ftp_login IS NULL) AND m_is_ftp_login IS NOT NULL THEN CAST(trunc(m_is_ftp_login) AS TINYINT) ELSE is_ftp_login END AS is_ftp_login,
         attack_cat,
         label
  FROM train_flows, m
), d AS (
  SELECT DISTINCT * FROM f
), s1 AS (
  SELECT count(*) AS rows_in, avg(CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END) AS mean, stddev_samp(CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END) AS sd FROM d
), k1 AS (
  SELECT d.* FROM d, s1
  WHERE s1.sd IS NULL OR s1.sd = 0 OR isnan(s1.sd) OR isinf(s1.sd)
     OR (CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END IS NOT NULL AND CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END > s1.mean - 3 * s1.sd AND CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END < s1.mean + 3 * s1.sd)
),
s2 AS (
  SELECT count(*) AS rows_in, avg(spkts) AS mean, stddev_samp(spkts) AS sd FROM k1
), k2 AS (
  SELECT k1.* FROM k1, s2
  WHERE s2.sd IS NULL OR s2.sd = 0 OR isnan(s2.sd) OR isinf(s2.sd)
     OR (spkts IS NOT NULL AND spkts > s2.mean - 3 * s2.sd AND spkts < s2.mean + 3 * s2.sd)
),
s3 AS (
  SELECT count(*) AS rows_in, avg(dpkts) AS mean, stddev_samp(dpkts) AS sd FROM k2
), k3 AS (
  SELECT k2.* FROM k2, s3
  WHERE s3.sd IS NULL OR s3.sd = 0 OR isnan(s3.sd) OR isinf(s3.sd)
     OR (dpkts IS NOT NULL AND dpkts > s3.mean - 3 * s3.sd AND dpkts < s3.mean + 3 * s3.sd)
),
s4 AS (
  SELECT count(*) AS rows_in, avg(sbytes) AS mean, stddev_samp(sbytes) AS sd FROM k3
), k4 AS (
  SELECT k3.* FROM k3, s4
  WHERE s4.sd IS NULL OR s4.sd = 0 OR isnan(s4.sd) OR isinf(s4.sd)
     OR (sbytes IS NOT NULL AND sbytes > s4.mean - 3 * s4.sd AND sbytes < s4.mean + 3 * s4.sd)
),
s5 AS (
  SELECT count(*) AS rows_in, avg(dbytes) AS mean, stddev_samp(dbytes) AS sd FROM k4
), k5 AS (
  SELECT k4.* FROM k4, s5
  WHERE s5.sd IS NULL OR s5.sd = 0 OR isnan(s5.sd) OR isinf(s5.sd)
     OR (dbytes IS NOT NULL AND dbytes > s5.mean - 3 * s5.sd AND dbytes < s5.mean + 3 * s5.sd)
),
s6 AS (
  SELECT count(*) AS rows_in, avg(CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END) AS mean, stddev_samp(CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END) AS sd FROM k5
), k6 AS (
  SELECT k5.* FROM k5, s6
  WHERE s6.sd IS NULL OR s6.sd = 0 OR isnan(s6.sd) OR isinf(s6.sd)
     OR (CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END IS NOT NULL AND CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END > s6.mean - 3 * s6.sd AND CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END < s6.mean + 3 * s6.sd)
),
s7 AS (
  SELECT count(*) AS rows_in, avg(sttl) AS mean, stddev_samp(sttl) AS sd FROM k6
), k7 AS (
  SELECT k6.* FROM k6, s7
  WHERE s7.sd IS NULL OR s7.sd = 0 OR isnan(s7.sd) OR isinf(s7.sd)
     OR (sttl IS NOT NULL AND sttl > s7.mean - 3 * s7.sd AND sttl < s7.mean + 3 * s7.sd)
),
s8 AS (
  SELECT count(*) AS rows_in, avg(dttl) AS mean, stddev_samp(dttl) AS sd FROM k7
), k8 AS (
  SELECT k7.* FROM k7, s8
  WHERE s8.sd IS NULL OR s8.sd = 0 OR isnan(s8.sd) OR isinf(s8.sd)
     OR (dttl IS NOT NULL AND dttl > s8.mean - 3 * s8.sd AND dttl < s8.mean + 3 * s8.sd)
),
s9 AS (
  SELECT count(*) AS rows_in, avg(CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END) AS mean, stddev_samp(CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END) AS sd FROM k8
), k9 AS (
  SELECT k8.* FROM k8, s9
  WHERE s9.sd IS NULL OR s9.sd = 0 OR isnan(s9.sd) OR isinf(s9.sd)
     OR (CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END IS NOT NULL AND CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END > s9.mean - 3 * s9.sd AND CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END < s9.mean + 3 * s9.sd)
),
s10 AS (
  SELECT count(*) AS rows_in, avg(CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END) AS mean, stddev_samp(CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END) AS sd FROM k9
), k10 AS (
  SELECT k9.* FROM k9, s10
  WHERE s10.sd IS NULL OR s10.sd = 0 OR isnan(s10.sd) OR isinf(s10.sd)
     OR (CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END IS NOT NULL AND CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END > s10.mean - 3 * s10.sd AND CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END < s10.mean + 3 * s10.sd)
),
s11 AS (
  SELECT count(*) AS rows_in, avg(sloss) AS mean, stddev_samp(sloss) AS sd FROM k10
), k11 AS (
  SELECT k10.* FROM k10, s11
  WHERE s11.sd IS NULL OR s11.sd = 0 OR isnan(s11.sd) OR isinf(s11.sd)
     OR (sloss IS NOT NULL AND sloss > s11.mean - 3 * s11.sd AND sloss < s11.mean + 3 * s11.sd)
),
s12 AS (
  SELECT count(*) AS rows_in, avg(dloss) AS mean, stddev_samp(dloss) AS sd FROM k11
), k12 AS (
  SELECT k11.* FROM k11, s12
  WHERE s12.sd IS NULL OR s12.sd = 0 OR isnan(s12.sd) OR isinf(s12.sd)
     OR (dloss IS NOT NULL AND dloss > s12.mean - 3 * s12.sd AND dloss < s12.mean + 3 * s12.sd)
),
s13 AS (
  SELECT count(*) AS rows_in, avg(CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END) AS mean, stddev_samp(CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END) AS sd FROM k12
), k13 AS (
  SELECT k12.* FROM k12, s13
  WHERE s13.sd IS NULL OR s13.sd = 0 OR isnan(s13.sd) OR isinf(s13.sd)
     OR (CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END IS NOT NULL AND CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END > s13.mean - 3 * s13.sd AND CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END < s13.mean + 3 * s13.sd)
),
s14 AS (
  SELECT count(*) AS rows_in, avg(CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END) AS mean, stddev_samp(CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END) AS sd FROM k13
), k14 AS (
  SELECT k13.* FROM k13, s14
  WHERE s14.sd IS NULL OR s14.sd = 0 OR isnan(s14.sd) OR isinf(s14.sd)
     OR (CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END IS NOT NULL AND CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END > s14.mean - 3 * s14.sd AND CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END < s14.mean + 3 * s14.sd)
),
s15 AS (
  SELECT count(*) AS rows_in, avg(CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END) AS mean, stddev_samp(CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END) AS sd FROM k14
), k15 AS (
  SELECT k14.* FROM k14, s15
  WHERE s15.sd IS NULL OR s15.sd = 0 OR isnan(s15.sd) OR isinf(s15.sd)
     OR (CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END IS NOT NULL AND CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END > s15.mean - 3 * s15.sd AND CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END < s15.mean + 3 * s15.sd)
),
s16 AS (
  SELECT count(*) AS rows_in, avg(smean) AS mean, stddev_samp(smean) AS sd FROM k15
), k16 AS (
  SELECT k15.* FROM k15, s16
  WHERE s16.sd IS NULL OR s16.sd = 0 OR isnan(s16.sd) OR isinf(s16.sd)
     OR (smean IS NOT NULL AND smean > s16.mean - 3 * s16.sd AND smean < s16.mean + 3 * s16.sd)
),
s17 AS (
  SELECT count(*) AS rows_in, avg(dmean) AS mean, stddev_samp(dmean) AS sd FROM k16
), k17 AS (
  SELECT k16.* FROM k16, s17
  WHERE s17.sd IS NULL OR s17.sd = 0 OR isnan(s17.sd) OR isinf(s17.sd)
     OR (dmean IS NOT NULL AND dmean > s17.mean - 3 * s17.sd AND dmean < s17.mean + 3 * s17.sd)
),
s18 AS (
  SELECT count(*) AS rows_in, avg(trans_depth) AS mean, stddev_samp(trans_depth) AS sd FROM k17
), k18 AS (
  SELECT k17.* FROM k17, s18
  WHERE s18.sd IS NULL OR s18.sd = 0 OR isnan(s18.sd) OR isinf(s18.sd)
     OR (trans_depth IS NOT NULL AND trans_depth > s18.mean - 3 * s18.sd AND trans_depth < s18.mean + 3 * s18.sd)
),
s19 AS (
  SELECT count(*) AS rows_in, avg(response_body_len) AS mean, stddev_samp(response_body_len) AS sd FROM k18
), k19 AS (
  SELECT k18.* FROM k18, s19
  WHERE s19.sd IS NULL OR s19.sd = 0 OR isnan(s19.sd) OR isinf(s19.sd)
     OR (response_body_len IS NOT NULL AND response_body_len > s19.mean - 3 * s19.sd AND response_body_len < s19.mean + 3 * s19.sd)
),
s20 AS (
  SELECT count(*) AS rows_in, avg(ct_srv_src) AS mean, stddev_samp(ct_srv_src) AS sd FROM k19
), k20 AS (
  SELECT k19.* FROM k19, s20
  WHERE s20.sd IS NULL OR s20.sd = 0 OR isnan(s20.sd) OR isinf(s20.sd)
     OR (ct_srv_src IS NOT NULL AND ct_srv_src > s20.mean - 3 * s20.sd AND ct_srv_src < s20.mean + 3 * s20.sd)
),
s21 AS (
  SELECT count(*) AS rows_in, avg(ct_dst_ltm) AS mean, stddev_samp(ct_dst_ltm) AS sd FROM k20
), k21 AS (
  SELECT k20.* FROM k20, s21
  WHERE s21.sd IS NULL OR s21.sd = 0 OR isnan(s21.sd) OR isinf(s21.sd)
     OR (ct_dst_ltm IS NOT NULL AND ct_dst_ltm > s21.mean - 3 * s21.sd AND ct_dst_ltm < s21.mean + 3 * s21.sd)
),
s22 AS (
  SELECT count(*) AS rows_in, avg(is_ftp_login) AS mean, stddev_samp(is_ftp_login) AS sd FROM k21
), k22 AS (
  SELECT k21.* FROM k21, s22
  WHERE s22.sd IS NULL OR s22.sd = 0 OR isnan(s22.sd) OR isinf(s22.sd)
     OR (is_ftp_login IS NOT NULL AND is_ftp_login > s22.mean - 3 * s22.sd AND is_ftp_login < s22.mean + 3 * s22.sd)
),
cnt AS (
  SELECT 'proto' AS c, proto AS v, count(*) AS n FROM k22 GROUP BY ALL
  UNION ALL SELECT 'service', service, count(*) FROM k22 GROUP BY ALL
  UNION ALL SELECT 'state', state, count(*) FROM k22 GROUP BY ALL
), idx AS (
  SELECT c, v, CASE WHEN v IS NULL THEN count(v) OVER (PARTITION BY c)
                    ELSE row_number() OVER (PARTITION BY c ORDER BY v IS NULL, n DESC, v) - 1 END AS i
  FROM cnt
), cleaned AS (
  SELECT k22.*,
         CAST((SELECT i FROM idx WHERE c = 'proto' AND v IS NOT DISTINCT FROM k22.proto) AS DOUBLE) AS proto_index,
         CAST((SELECT i FROM idx WHERE c = 'service' AND v IS NOT DISTINCT FROM k22.service) AS DOUBLE) AS service_index,
         CAST((SELECT i FROM idx WHERE c = 'state' AND v IS NOT DISTINCT FROM k22.state) AS DOUBLE) AS state_index
  FROM k22
)
SELECT * FROM cleaned
