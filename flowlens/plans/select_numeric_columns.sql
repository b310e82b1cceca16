-- Numeric columns of the training flows in schema order, with their SQL type
-- and whether they lie in the measurement span dur .. is_ftp_login.
WITH c AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, data_type
  FROM information_schema.columns WHERE table_name = 'train_flows'
), span AS (
  SELECT max(position) FILTER (WHERE column_name = 'dur') AS first_pos,
         max(position) FILTER (WHERE column_name = 'is_ftp_login') AS last_pos
  FROM c
)
SELECT position, column_name,
       CASE data_type WHEN 'TINYINT' THEN 'tinyint' WHEN 'SMALLINT' THEN 'smallint'
                      WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'FLOAT' THEN 'float' WHEN 'DOUBLE' THEN 'double'
                      ELSE lower(data_type) END AS data_type,
       position BETWEEN first_pos AND last_pos AS measurement
FROM c, span
WHERE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
   OR data_type LIKE 'DECIMAL%'
