WITH folded AS (
  SELECT *, coalesce(nullif(record_type_translated, ''), 'NULL') AS type_value,
    concat(replace(legacy_table_name, '_REOCCUR', ''), '_', type_value) AS stage_table_name
  FROM data_dictionary
  WHERE legacy_column_name NOT IN ('Modification_Count', 'Distributed_KEY')
    AND NOT regexp_matches(legacy_column_name, 'RECORD.KEY$'))
SELECT 'PROD' AS partition_key,
  concat_ws('-', version_number, file_source, stage_table_name, legacy_column_name) AS row_key,
  file_source, 'Legacy' AS schema_name, type_value AS record_type, stage_table_name,
  legacy_column_name AS stage_column_name, upper(legacy_easy_data_type) AS stage_easy_data_type,
  sequence_number, is_base64, version_number
FROM folded
