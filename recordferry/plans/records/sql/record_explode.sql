-- uses: column_occurrences
WITH child_rows AS (
  SELECT DISTINCT change_id, file_source, tag, is_history, record_key, table_name, occurrence,
    dts_dttmsp, create_ts, modify_ts, modify_id
  FROM column_occurrences WHERE is_child)
SELECT file_source, is_history, record_key, table_name, occurrence,
  list(raw_value ORDER BY column_name) AS column_values, dts_dttmsp, create_ts, modify_ts, modify_id
FROM child_rows
JOIN data_columns USING (file_source, tag, table_name)
LEFT JOIN occurrences USING (change_id, field_name, occurrence)
GROUP BY ALL
