-- uses: decodings
SELECT file_source, is_history, record_key, table_name, column_name, occurrence,
  CASE WHEN NOT well_formed THEN 'bad_base64' WHEN decoded IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status, decoded
FROM mapped_values JOIN decodings USING (raw_value)
WHERE is_base64 = 1
