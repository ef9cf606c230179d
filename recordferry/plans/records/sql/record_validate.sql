-- uses: typed_values
SELECT file_source, is_history, record_key, table_name, column_name, occurrence,
  if(too_long, 'too_long', 'invalid_value') AS violation, raw_value
FROM typed_values WHERE status = 'invalid' OR too_long
UNION ALL
SELECT file_source, is_history, record_key, table_name, column_name, occurrence, 'not_repeating', raw_value
FROM column_occurrences ANTI JOIN (FROM data_columns WHERE is_child) USING (file_source, tag, field_name)
WHERE occurrence > 1
