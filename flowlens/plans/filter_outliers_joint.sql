-- Rows inside three sigmas of every measurement, all bounds from one pass.
WITH s AS (
  SELECT avg(CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END) AS m_dur, stddev_samp(CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END) AS s_dur,
       avg(spkts) AS m_spkts, stddev_samp(spkts) AS s_spkts,
       avg(dpkts) AS m_dpkts, stddev_samp(dpkts) AS s_dpkts,
       avg(sbytes) AS m_sbytes, stddev_samp(sbytes) AS s_sbytes,
       avg(dbytes) AS m_dbytes, stddev_samp(dbytes) AS s_dbytes,
       avg(CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END) AS m_rate, stddev_samp(CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END) AS s_rate,
       avg(sttl) AS m_sttl, stddev_samp(sttl) AS s_sttl,
       avg(dttl) AS m_dttl, stddev_samp(dttl) AS s_dttl,
       avg(CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END) AS m_sload, stddev_samp(CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END) AS s_sload,
       avg(CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END) AS m_dload, stddev_samp(CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END) AS s_dload,
       avg(sloss) AS m_sloss, stddev_samp(sloss) AS s_sloss,
       avg(dloss) AS m_dloss, stddev_samp(dloss) AS s_dloss,
       avg(CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END) AS m_sinpkt, stddev_samp(CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END) AS s_sinpkt,
       avg(CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END) AS m_dinpkt, stddev_samp(CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END) AS s_dinpkt,
       avg(CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END) AS m_tcprtt, stddev_samp(CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END) AS s_tcprtt,
       avg(smean) AS m_smean, stddev_samp(smean) AS s_smean,
       avg(dmean) AS m_dmean, stddev_samp(dmean) AS s_dmean,
       avg(trans_depth) AS m_trans_depth, stddev_samp(trans_depth) AS s_trans_depth,
       avg(response_body_len) AS m_response_body_len, stddev_samp(response_body_len) AS s_response_body_len,
       avg(ct_srv_src) AS m_ct_srv_src, stddev_samp(ct_srv_src) AS s_ct_srv_src,
       avg(ct_dst_ltm) AS m_ct_dst_ltm, stddev_samp(ct_dst_ltm) AS s_ct_dst_ltm,
       avg(is_ftp_login) AS m_is_ftp_login, stddev_samp(is_ftp_login) AS s_is_ftp_login
  FROM train_flows
)
SELECT train_flows.* FROM train_flows, s
WHERE (s_dur IS NULL OR s_dur = 0 OR isnan(s_dur) OR isinf(s_dur) OR (CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END IS NOT NULL AND CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END > m_dur - 3 * s_dur AND CASE WHEN lower(CAST(dur AS VARCHAR)) = 'nan' THEN NULL ELSE dur END < m_dur + 3 * s_dur))
  AND (s_spkts IS NULL OR s_spkts = 0 OR isnan(s_spkts) OR isinf(s_spkts) OR (spkts IS NOT NULL AND spkts > m_spkts - 3 * s_spkts AND spkts < m_spkts + 3 * s_spkts))
  AND (s_dpkts IS NULL OR s_dpkts = 0 OR isnan(s_dpkts) OR isinf(s_dpkts) OR (dpkts IS NOT NULL AND dpkts > m_dpkts - 3 * s_dpkts AND dpkts < m_dpkts + 3 * s_dpkts))
  AND (s_sbytes IS NULL OR s_sbytes = 0 OR isnan(s_sbytes) OR isinf(s_sbytes) OR (sbytes IS NOT NULL AND sbytes > m_sbytes - 3 * s_sbytes AND sbytes < m_sbytes + 3 * s_sbytes))
  AND (s_dbytes IS NULL OR s_dbytes = 0 OR isnan(s_dbytes) OR isinf(s_dbytes) OR (dbytes IS NOT NULL AND dbytes > m_dbytes - 3 * s_dbytes AND dbytes < m_dbytes + 3 * s_dbytes))
  AND (s_rate IS NULL OR s_rate = 0 OR isnan(s_rate) OR isinf(s_rate) OR (CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END IS NOT NULL AND CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END > m_rate - 3 * s_rate AND CASE WHEN lower(CAST(rate AS VARCHAR)) = 'nan' THEN NULL ELSE rate END < m_rate + 3 * s_rate))
  AND (s_sttl IS NULL OR s_sttl = 0 OR isnan(s_sttl) OR isinf(s_sttl) OR (sttl IS NOT NULL AND sttl > m_sttl - 3 * s_sttl AND sttl < m_sttl + 3 * s_sttl))
  AND (s_dttl IS NULL OR s_dttl = 0 OR isnan(s_dttl) OR isinf(s_dttl) OR (dttl IS NOT NULL AND dttl > m_dttl - 3 * s_dttl AND dttl < m_dttl + 3 * s_dttl))
  AND (s_sload IS NULL OR s_sload = 0 OR isnan(s_sload) OR isinf(s_sload) OR (CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END IS NOT NULL AND CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END > m_sload - 3 * s_sload AND CASE WHEN lower(CAST(sload AS VARCHAR)) = 'nan' THEN NULL ELSE sload END < m_sload + 3 * s_sload))
  AND (s_dload IS NULL OR s_dload = 0 OR isnan(s_dload) OR isinf(s_dload) OR (CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END IS NOT NULL AND CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END > m_dload - 3 * s_dload AND CASE WHEN lower(CAST(dload AS VARCHAR)) = 'nan' THEN NULL ELSE dload END < m_dload + 3 * s_dload))
  AND (s_sloss IS NULL OR s_sloss = 0 OR isnan(s_sloss) OR isinf(s_sloss) OR (sloss IS NOT NULL AND sloss > m_sloss - 3 * s_sloss AND sloss < m_sloss + 3 * s_sloss))
  AND (s_dloss IS NULL OR s_dloss = 0 OR isnan(s_dloss) OR isinf(s_dloss) OR (dloss IS NOT NULL AND dloss > m_dloss - 3 * s_dloss AND dloss < m_dloss + 3 * s_dloss))
  AND (s_sinpkt IS NULL OR s_sinpkt = 0 OR isnan(s_sinpkt) OR isinf(s_sinpkt) OR (CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END IS NOT NULL AND CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END > m_sinpkt - 3 * s_sinpkt AND CASE WHEN lower(CAST(sinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE sinpkt END < m_sinpkt + 3 * s_sinpkt))
  AND (s_dinpkt IS NULL OR s_dinpkt = 0 OR isnan(s_dinpkt) OR isinf(s_dinpkt) OR (CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END IS NOT NULL AND CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END > m_dinpkt - 3 * s_dinpkt AND CASE WHEN lower(CAST(dinpkt AS VARCHAR)) = 'nan' THEN NULL ELSE dinpkt END < m_dinpkt + 3 * s_dinpkt))
  AND (s_tcprtt IS NULL OR s_tcprtt = 0 OR isnan(s_tcprtt) OR isinf(s_tcprtt) OR (CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END IS NOT NULL AND CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END > m_tcprtt - 3 * s_tcprtt AND CASE WHEN lower(CAST(tcprtt AS VARCHAR)) = 'nan' THEN NULL ELSE tcprtt END < m_tcprtt + 3 * s_tcprtt))
  AND (s_smean IS NULL OR s_smean = 0 OR isnan(s_smean) OR isinf(s_smean) OR (smean IS NOT NULL AND smean > m_smean - 3 * s_smean AND smean < m_smean + 3 * s_smean))
  AND (s_dmean IS NULL OR s_dmean = 0 OR isnan(s_dmean) OR isinf(s_dmean) OR (dmean IS NOT NULL AND dmean > m_dmean - 3 * s_dmean AND dmean < m_dmean + 3 * s_dmean))
  AND (s_trans_depth IS NULL OR s_trans_depth = 0 OR isnan(s_trans_depth) OR isinf(s_trans_depth) OR (trans_depth IS NOT NULL AND trans_depth > m_trans_depth - 3 * s_trans_depth AND trans_depth < m_trans_depth + 3 * s_trans_depth))
  AND (s_response_body_len IS NULL OR s_response_body_len = 0 OR isnan(s_response_body_len) OR isinf(s_response_body_len) OR (response_body_len IS NOT NULL AND response_body_len > m_response_body_len - 3 * s_response_body_len AND response_body_len < m_response_body_len + 3 * s_response_body_len))
  AND (s_ct_srv_src IS NULL OR s_ct_srv_src = 0 OR isnan(s_ct_srv_src) OR isinf(s_ct_srv_src) OR (ct_srv_src IS NOT NULL AND ct_srv_src > m_ct_srv_src - 3 * s_ct_srv_src AND ct_srv_src < m_ct_srv_src + 3 * s_ct_srv_src))
  AND (s_ct_dst_ltm IS NULL OR s_ct_dst_ltm = 0 OR isnan(s_ct_dst_ltm) OR isinf(s_ct_dst_ltm) OR (ct_dst_ltm IS NOT NULL AND ct_dst_ltm > m_ct_dst_ltm - 3 * s_ct_dst_ltm AND ct_dst_ltm < m_ct_dst_ltm + 3 * s_ct_dst_ltm))
  AND (s_is_ftp_login IS NULL OR s_is_ftp_login = 0 OR isnan(s_is_ftp_login) OR isinf(s_is_ftp_login) OR (is_ftp_login IS NOT NULL AND is_ftp_login > m_is_ftp_login - 3 * s_is_ftp_login AND is_ftp_login < m_is_ftp_login + 3 * s_is_ftp_login))
