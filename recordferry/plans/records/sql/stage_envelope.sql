-- uses: latest_changes, occurrences, stage_columns
SELECT file_source, is_history, record_key, stage_table, coalesce(o.occurrence, 1) AS occurrence,
  if(ends_with(stage_table, '_REOCCUR'), source || '_', '') || 'RECORD_KEY' AS key_column,
  record_type, source_deleted, dts_dttmsp, create_ts, modify_ts, modify_id, count(raw_value)::INT AS filled_columns
FROM latest_changes
JOIN stage_columns ON source = file_source || if(is_history, '_HIST', '')
LEFT JOIN occurrences o USING (change_id, field_name)
WHERE if(ends_with(stage_table, '_REOCCUR'), o.occurrence IS NOT NULL, coalesce(o.occurrence, 1) = 1)
GROUP BY ALL
