-- Missing measurements (null, or NaN in float columns) filled with the mean
-- of the column's non-missing values; integer columns get it truncated.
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
)
SELECT id, CASE WHEN (dur IS NULL OR lower(CAST(dur AS VARCHAR)) = 'nan') AND m_dur IS NOT NULL THEN m_dur ELSE dur END AS dur, CASE WHEN (spkts IS NULL) AND m_spkts IS NOT NULL THEN CAST(trunc(m_spkts) AS INTEGER) ELSE spkts END AS spkts, CASE WHEN (dpkts IS NULL) AND m_dpkts IS NOT NULL THEN CAST(trunc(m_dpkts) AS INTEGER) ELSE dpkts END AS dpkts, CASE WHEN (sbytes IS NULL) AND m_sbytes IS NOT NULL THEN CAST(trunc(m_sbytes) AS BIGINT) ELSE sbytes END AS sbytes, CASE WHEN (dbytes IS NULL) AND m_dbytes IS NOT NULL THEN CAST(trunc(m_dbytes) AS BIGINT) ELSE dbytes END AS dbytes, CASE WHEN (rate IS NULL OR lower(CAST(rate AS VARCHAR)) = 'nan') AND m_rate IS NOT NULL THEN m_rate ELSE rate END AS rate, CASE WHEN (sttl IS NULL) AND m_sttl IS NOT NULL THEN CAST(trunc(m_sttl) AS SMALLINT) ELSE sttl END AS sttl, CASE WHEN (dttl IS NULL) AND m_dttl IS NOT NULL THEN CAST(trunc(m_dttl) AS SMALLINT) ELSE dttl END AS dttl, CASE WHEN (sload IS NULL OR lower(CAST(sload AS VARCHAR)) = 'nan') AND m_sload IS NOT NULL THEN m_sload ELSE sload END AS sload, CASE WHEN (dload IS NULL OR lower(CAST(dload AS VARCHAR)) = 'nan') AND m_dload IS NOT NULL THEN m_dload ELSE dload END AS dload, CASE WHEN (sloss IS NULL) AND m_sloss IS NOT NULL THEN CAST(trunc(m_sloss) AS INTEGER) ELSE sloss END AS sloss, CASE WHEN (dloss IS NULL) AND m_dloss IS NOT NULL THEN CAST(trunc(m_dloss) AS INTEGER) ELSE dloss END AS dloss, CASE WHEN (sinpkt IS NULL OR lower(CAST(sinpkt AS VARCHAR)) = 'nan') AND m_sinpkt IS NOT NULL THEN m_sinpkt ELSE sinpkt END AS sinpkt, CASE WHEN (dinpkt IS NULL OR lower(CAST(dinpkt AS VARCHAR)) = 'nan') AND m_dinpkt IS NOT NULL THEN m_dinpkt ELSE dinpkt END AS dinpkt, CASE WHEN (tcprtt IS NULL OR lower(CAST(tcprtt AS VARCHAR)) = 'nan') AND m_tcprtt IS NOT NULL THEN m_tcprtt ELSE tcprtt END AS tcprtt, CASE WHEN (smean IS NULL) AND m_smean IS NOT NULL THEN CAST(trunc(m_smean) AS INTEGER) ELSE smean END AS smean, CASE WHEN (dmean IS NULL) AND m_dmean IS NOT NULL THEN CAST(trunc(m_dmean) AS INTEGER) ELSE dmean END AS dmean, CASE WHEN (trans_depth IS NULL) AND m_trans_depth IS NOT NULL THEN CAST(trunc(m_trans_depth) AS INTEGER) ELSE trans_depth END AS trans_depth, CASE WHEN (response_body_len IS NULL) AND m_response_body_len IS NOT NULL THEN CAST(trunc(m_response_body_len) AS BIGINT) ELSE response_body_len END AS response_body_len, CASE WHEN (ct_srv_src IS NULL) AND m_ct_srv_src IS NOT NULL THEN CAST(trunc(m_ct_srv_src) AS INTEGER) ELSE ct_srv_src END AS ct_srv_src, CASE WHEN (ct_dst_ltm IS NULL) AND m_ct_dst_ltm IS NOT NULL THEN CAST(trunc(m_ct_dst_ltm) AS INTEGER) ELSE ct_dst_ltm END AS ct_dst_ltm, CASE WHEN (is_ftp_login IS NULL) AND m_is_ftp_login IS NOT NULL THEN CAST(trunc(m_is_ftp_login) AS TINYINT) ELSE is_ftp_login END AS is_ftp_login
FROM train_flows, m
