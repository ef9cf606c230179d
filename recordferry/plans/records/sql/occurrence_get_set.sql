-- uses: live_records, occurrences, data_columns
WITH fields AS (SELECT change_id, field_name, list(raw_value ORDER BY occurrence) AS held FROM occurrences GROUP BY ALL)
SELECT file_source, is_history, record_key, field_name, held[2] AS read_value,
  list_concat([held[1], held[2], held[3], 'VOID'], held[5:]) AS values_after
FROM live_records
JOIN (SELECT DISTINCT file_source, tag, field_name FROM data_columns WHERE is_child AND field_name IS NOT NULL)
  USING (file_source, tag)
LEFT JOIN fields USING (change_id, field_name)
