-- Status of every topic record: malformed (not UTF-8 text holding one JSON
-- object), missing_features (a catalog key absent), invalid_value (a
-- catalog key holding a non-number), else ok; and how many keys are absent.
WITH r AS (
  SELECT topic_partition, topic_offset, try(decode(value)) AS text FROM topic_records
), p AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_object
  FROM r
), k AS (
  SELECT p.topic_partition, p.topic_offset,
         json_type(p.text, '$."' || c.feature || '"') AS t
  FROM p, feature_catalog c WHERE p.is_object
), agg AS (
  SELECT topic_partition, topic_offset,
         count(*) FILTER (WHERE t IS NULL) AS missing,
         count(*) FILTER (WHERE t IS NOT NULL AND t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS invalid
  FROM k GROUP BY ALL
)
SELECT p.topic_partition, p.topic_offset,
       CASE WHEN NOT p.is_object THEN 'malformed'
            WHEN agg.missing > 0 THEN 'missing_features'
            WHEN agg.invalid > 0 THEN 'invalid_value' ELSE 'ok' END AS status,
       CAST(CASE WHEN p.is_object THEN agg.missing END AS INTEGER) AS missing
FROM p LEFT JOIN agg USING (topic_partition, topic_offset)
