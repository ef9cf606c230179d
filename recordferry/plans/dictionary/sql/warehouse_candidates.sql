-- uses: flagged_legacy_columns
SELECT 'PROD' AS partition_key, row_key, file_source, coalesce(nullif(record_type, ''), 'No Rectype') AS record_type,
  table_name, column_name, upper(mfd_easy_data_type) AS dw_easy_data_type,
  coalesce(function_name, 'No Rule') AS translation_rule, legacy_table_name AS stage_table_name,
  rectype_reoccur_yn, stage_reoccur_yn, legacy_column_name AS stage_column_name, sequence_number,
  is_memory_optimized, mfd_schema_name AS dw_schema_name, has_history_group, is_history_table, history_table_name,
  upper(sql_type) AS sql_type, column_length, decimal_places, occurrence_flag,
  upper(coalesce(data_type, sql_type)) AS java_data_type, version_number
FROM flagged_legacy_columns
LEFT JOIN conversion_rules ON translation_rule = conversion_rule
LEFT JOIN type_overrides USING (file_source, column_name)
