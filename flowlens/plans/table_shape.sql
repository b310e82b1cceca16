-- Rows, columns and column names of each flow and message table.
WITH cols AS (
  SELECT table_name, CAST(count(*) AS INTEGER) AS column_count,
         string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
  FROM information_schema.columns
  WHERE table_name IN ('train_flows', 'test_flows', 'export_lines', 'topic_records', 'feature_catalog')
  GROUP BY table_name
), n AS (
  SELECT 'train_flows' AS table_name, count(*) AS row_count FROM train_flows
  UNION ALL SELECT 'test_flows', count(*) FROM test_flows
  UNION ALL SELECT 'export_lines', count(*) FROM export_lines
  UNION ALL SELECT 'topic_records', count(*) FROM topic_records
  UNION ALL SELECT 'feature_catalog', count(*) FROM feature_catalog
)
SELECT table_name, row_count, column_count, column_names FROM n JOIN cols USING (table_name)
