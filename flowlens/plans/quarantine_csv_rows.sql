-- Export data lines that do not parse, with the reason.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text,
         starts_with(file_name, 'part-') AS is_data
  FROM export_lines
), h AS (
  SELECT file_name, list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS header_fields FROM l WHERE is_data AND line_no = 1
), d AS (
  SELECT l.file_name, l.line_no, l.line, h.header_fields, list_transform(regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM l JOIN h USING (file_name)
  WHERE l.is_data AND l.line_no > 1 AND l.text <> ''
), r AS (
  SELECT file_name, line_no, line, len(fields) = len(header_fields) AS same_count,
         nullif(CASE WHEN list_position(header_fields, 'id') > 0 THEN fields[list_position(header_fields, 'id')] END, '') AS raw_id, nullif(CASE WHEN list_position(header_fields, 'stime') > 0 THEN fields[list_position(header_fields, 'stime')] END, '') AS raw_stime, nullif(CASE WHEN list_position(header_fields, 'srcip') > 0 THEN fields[list_position(header_fields, 'srcip')] END, '') AS raw_srcip, nullif(CASE WHEN list_position(header_fields, 'sport') > 0 THEN fields[list_position(header_fields, 'sport')] END, '') AS raw_sport, nullif(CASE WHEN list_position(header_fields, 'dstip') > 0 THEN fields[list_position(header_fields, 'dstip')] END, '') AS raw_dstip, nullif(CASE WHEN list_position(header_fields, 'dsport') > 0 THEN fields[list_position(header_fields, 'dsport')] END, '') AS raw_dsport, nullif(CASE WHEN list_position(header_fields, 'proto') > 0 THEN fields[list_position(header_fields, 'proto')] END, '') AS raw_proto, nullif(CASE WHEN list_position(header_fields, 'service') > 0 THEN fields[list_position(header_fields, 'service')] END, '') AS raw_service, nullif(CASE WHEN list_position(header_fields, 'state') > 0 THEN fields[list_position(header_fields, 'state')] END, '') AS raw_state, nullif(CASE WHEN list_position(header_fields, 'dur') > 0 THEN fields[list_position(header_fields, 'dur')] END, '') AS raw_dur, nullif(CASE WHEN list_position(header_fields, 'spkts') > 0 THEN fields[list_position(header_fields, 'spkts')] END, '') AS raw_spkts, nullif(CASE WHEN list_position(header_fields, 'dpkts') > 0 THEN fields[list_position(header_fields, 'dpkts')] END, '') AS raw_dpkts, nullif(CASE WHEN list_position(header_fields, 'sbytes') > 0 THEN fields[list_position(header_fields, 'sbytes')] END, '') AS raw_sbytes, nullif(CASE WHEN list_position(header_fields, 'dbytes') > 0 THEN fields[list_position(header_fields, 'dbytes')] END, '') AS raw_dbytes, nullif(CASE WHEN list_position(header_fields, 'rate') > 0 THEN fields[list_position(header_fields, 'rate')] END, '') AS raw_rate, nullif(CASE WHEN list_position(header_fields, 'sttl') > 0 THEN fields[list_position(header_fields, 'sttl')] END, '') AS raw_sttl, nullif(CASE WHEN list_position(header_fields, 'dttl') > 0 THEN fields[list_position(header_fields, 'dttl')] END, '') AS raw_dttl, nullif(CASE WHEN list_position(header_fields, 'sload') > 0 THEN fields[list_position(header_fields, 'sload')] END, '') AS raw_sload, nullif(CASE WHEN list_position(header_fields, 'dload') > 0 THEN fields[list_position(header_fields, 'dload')] END, '') AS raw_dload, nullif(CASE WHEN list_position(header_fields, 'smean') > 0 THEN fields[list_position(header_fields, 'smean')] END, '') AS raw_smean, nullif(CASE WHEN list_position(header_fields, 'dmean') > 0 THEN fields[list_position(header_fields, 'dmean')] END, '') AS raw_dmean, nullif(CASE WHEN list_position(header_fields, 'ct_srv_src') > 0 THEN fields[list_position(header_fields, 'ct_srv_src')] END, '') AS raw_ct_srv_src, nullif(CASE WHEN list_position(header_fields, 'attack_cat') > 0 THEN fields[list_position(header_fields, 'attack_cat')] END, '') AS raw_attack_cat, nullif(CASE WHEN list_position(header_fields, 'label') > 0 THEN fields[list_position(header_fields, 'label')] END, '') AS raw_label
  FROM d
), t AS (
  SELECT file_name, line_no, line, same_count,
         TRY_CAST(raw_id AS BIGINT) AS id, TRY_CAST(raw_stime || 'Z' AS TIMESTAMPTZ) AS stime, raw_srcip AS srcip, TRY_CAST(raw_sport AS INTEGER) AS sport, raw_dstip AS dstip, TRY_CAST(raw_dsport AS INTEGER) AS dsport, raw_proto AS proto, raw_service AS service, raw_state AS state, TRY_CAST(raw_dur AS DOUBLE) AS dur, TRY_CAST(raw_spkts AS INTEGER) AS spkts, TRY_CAST(raw_dpkts AS INTEGER) AS dpkts, TRY_CAST(raw_sbytes AS BIGINT) AS sbytes, TRY_CAST(raw_dbytes AS BIGINT) AS dbytes, TRY_CAST(raw_rate AS DOUBLE) AS rate, TRY_CAST(raw_sttl AS SMALLINT) AS sttl, TRY_CAST(raw_dttl AS SMALLINT) AS dttl, TRY_CAST(raw_sload AS DOUBLE) AS sload, TRY_CAST(raw_dload AS DOUBLE) AS dload, TRY_CAST(raw_smean AS INTEGER) AS smean, TRY_CAST(raw_dmean AS INTEGER) AS dmean, TRY_CAST(raw_ct_srv_src AS INTEGER) AS ct_srv_src, raw_attack_cat AS attack_cat, TRY_CAST(raw_label AS INTEGER) AS label,
         (raw_id IS NOT NULL AND TRY_CAST(raw_id AS BIGINT) IS NULL) OR (raw_stime IS NOT NULL AND TRY_CAST(raw_stime || 'Z' AS TIMESTAMPTZ) IS NULL) OR (raw_srcip IS NOT NULL AND raw_srcip IS NULL) OR (raw_sport IS NOT NULL AND TRY_CAST(raw_sport AS INTEGER) IS NULL) OR (raw_dstip IS NOT NULL AND raw_dstip IS NULL) OR (raw_dsport IS NOT NULL AND TRY_CAST(raw_dsport AS INTEGER) IS NULL) OR (raw_proto IS NOT NULL AND raw_proto IS NULL) OR (raw_service IS NOT NULL AND raw_service IS NULL) OR (raw_state IS NOT NULL AND raw_state IS NULL) OR (raw_dur IS NOT NULL AND TRY_CAST(raw_dur AS DOUBLE) IS NULL) OR (raw_spkts IS NOT NULL AND TRY_CAST(raw_spkts AS INTEGER) IS NULL) OR (raw_dpkts IS NOT NULL AND TRY_CAST(raw_dpkts AS INTEGER) IS NULL) OR (raw_sbytes IS NOT NULL AND TRY_CAST(raw_sbytes AS BIGINT) IS NULL) OR (raw_dbytes IS NOT NULL AND TRY_CAST(raw_dbytes AS BIGINT) IS NULL) OR (raw_rate IS NOT NULL AND TRY_CAST(raw_rate AS DOUBLE) IS NULL) OR (raw_sttl IS NOT NULL AND TRY_CAST(raw_sttl AS SMALLINT) IS NULL) OR (raw_dttl IS NOT NULL AND TRY_CAST(raw_dttl AS SMALLINT) IS NULL) OR (raw_sload IS NOT NULL AND TRY_CAST(raw_sload AS DOUBLE) IS NULL) OR (raw_dload IS NOT NULL AND TRY_CAST(raw_dload AS DOUBLE) IS NULL) OR (raw_smean IS NOT NULL AND TRY_CAST(raw_smean AS INTEGER) IS NULL) OR (raw_dmean IS NOT NULL AND TRY_CAST(raw_dmean AS INTEGER) IS NULL) OR (raw_ct_srv_src IS NOT NULL AND TRY_CAST(raw_ct_srv_src AS INTEGER) IS NULL) OR (raw_attack_cat IS NOT NULL AND raw_attack_cat IS NULL) OR (raw_label IS NOT NULL AND TRY_CAST(raw_label AS INTEGER) IS NULL) AS bad
  FROM r
), s AS (
  SELECT *, CASE WHEN NOT same_count THEN 'field_count' WHEN bad THEN 'bad_value' ELSE 'ok' END AS status FROM t
)
SELECT file_name, line_no, line, status AS reason FROM s WHERE status <> 'ok'
