-- Each record's body decoded: malformed flag, integer id, passthrough
-- numbers (null unless numbers; integer fields null unless integral) and the
-- number of catalog features present as keys.
WITH r AS (
  SELECT topic_partition, topic_offset, event_ts, try(decode(value)) AS text FROM topic_records
), p AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_object
  FROM r
), keys AS (
  SELECT p.topic_partition, p.topic_offset,
         count(*) FILTER (WHERE json_type(p.text, '$."' || c.feature || '"') IS NOT NULL) AS n
  FROM p, feature_catalog c WHERE p.is_object GROUP BY ALL
), num AS (
  SELECT *,
         CASE WHEN is_object AND json_type(text, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.id') AS DOUBLE) END AS id_d,
         CASE WHEN is_object AND json_type(text, '$.dur') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.dur') AS DOUBLE) END AS dur_d,
         CASE WHEN is_object AND json_type(text, '$.spkts') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.spkts') AS DOUBLE) END AS spkts_d,
         CASE WHEN is_object AND json_type(text, '$.dpkts') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.dpkts') AS DOUBLE) END AS dpkts_d,
         CASE WHEN is_object AND json_type(text, '$.sbytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.sbytes') AS DOUBLE) END AS sbytes_d,
         CASE WHEN is_object AND json_type(text, '$.dbytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.dbytes') AS DOUBLE) END AS dbytes_d,
         CASE WHEN is_object AND json_type(text, '$.sttl') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.sttl') AS DOUBLE) END AS sttl_d,
         CASE WHEN is_object AND json_type(text, '$.dttl') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(text, '$.dttl') AS DOUBLE) END AS dttl_d
  FROM p
)
SELECT num.topic_partition, num.topic_offset, num.event_ts, NOT num.is_object AS malformed,
       CASE WHEN id_d = floor(id_d) THEN CAST(json_extract(text, '$.id') AS BIGINT) END AS flow_id,
       dur_d AS dur,
       CASE WHEN spkts_d = floor(spkts_d) THEN CAST(spkts_d AS BIGINT) END AS spkts,
       CASE WHEN dpkts_d = floor(dpkts_d) THEN CAST(dpkts_d AS BIGINT) END AS dpkts,
       CASE WHEN sbytes_d = floor(sbytes_d) THEN CAST(json_extract(text, '$.sbytes') AS DOUBLE)::BIGINT END AS sbytes,
       CASE WHEN dbytes_d = floor(dbytes_d) THEN CAST(json_extract(text, '$.dbytes') AS DOUBLE)::BIGINT END AS dbytes,
       CASE WHEN sttl_d = floor(sttl_d) THEN CAST(sttl_d AS INTEGER) END AS sttl,
       CASE WHEN dttl_d = floor(dttl_d) THEN CAST(dttl_d AS INTEGER) END AS dttl,
       CAST(CASE WHEN num.is_object THEN coalesce(keys.n, 0) END AS INTEGER) AS feature_keys
FROM num LEFT JOIN keys USING (topic_partition, topic_offset)
