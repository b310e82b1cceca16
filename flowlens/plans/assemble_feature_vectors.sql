-- The catalog-ordered feature values of every record whose status is ok.
WITH r AS (
  SELECT topic_partition, topic_offset, try(decode(value)) AS text FROM topic_records
), p AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_object
  FROM r
), k AS (
  SELECT p.topic_partition, p.topic_offset, c.position,
         json_type(p.text, '$."' || c.feature || '"') AS t,
         json_extract(p.text, '$."' || c.feature || '"') AS v
  FROM p, feature_catalog c WHERE p.is_object
), agg AS (
  SELECT topic_partition, topic_offset,
         count(*) FILTER (WHERE t IS NULL OR t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS bad,
         list(TRY_CAST(v AS DOUBLE) ORDER BY position) AS features
  FROM k GROUP BY ALL
)
SELECT p.topic_partition, p.topic_offset,
       CASE WHEN json_type(p.text, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 AND CAST(json_extract(p.text, '$.id') AS DOUBLE) = floor(CAST(json_extract(p.text, '$.id') AS DOUBLE))
            THEN CAST(json_extract(p.text, '$.id') AS DOUBLE)::BIGINT END AS flow_id,
       agg.features
FROM p JOIN agg USING (topic_partition, topic_offset)
WHERE agg.bad = 0
