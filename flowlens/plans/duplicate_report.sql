-- Groups of two or more training rows equal in every column but the id.
SELECT min(id) AS first_id, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM train_flows
GROUP BY stime, srcip, sport, dstip, dsport, proto, service, state, dur, spkts, dpkts, sbytes, dbytes, rate, sttl, dttl, sload, dload, sloss, dloss, sinpkt, dinpkt, tcprtt, smean, dmean, trans_depth, response_body_len, ct_srv_src, ct_dst_ltm, is_ftp_login, attack_cat, label, proto_index
HAVING count(*) >= 2
