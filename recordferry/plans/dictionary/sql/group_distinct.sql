SELECT DISTINCT 'PROD' AS partition_key,
  concat_ws('-', version_number, file_source, legacy_table_name, legacy_column_name) AS row_key,
  'Legacy' AS schema_name, legacy_table_name AS stage_table_name, legacy_column_name AS stage_column_name,
  upper(legacy_easy_data_type) AS stage_easy_data_type, is_base64, is_history_table AS is_history, mfd_schema_name,
  version_number
FROM data_dictionary
WHERE legacy_table_name IS NOT NULL AND legacy_column_name NOT IN ('Modification_Count', 'Distributed_KEY')
