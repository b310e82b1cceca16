-- Records that fail the gate, with status and the raw body.
WITH r AS (
  SELECT topic_partition, topic_offset, event_ts, value, try(decode(value)) AS text FROM topic_records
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
), s AS (
  SELECT p.topic_partition, p.topic_offset, p.event_ts, p.value,
         CASE WHEN NOT p.is_object THEN 'malformed'
              WHEN agg.missing > 0 THEN 'missing_features'
              WHEN agg.invalid > 0 THEN 'invalid_value' ELSE 'ok' END AS status
  FROM p LEFT JOIN agg USING (topic_partition, topic_offset)
)
SELECT topic_partition, topic_offset, event_ts, status, value FROM s WHERE status <> 'ok'
