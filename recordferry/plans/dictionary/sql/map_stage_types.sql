-- uses: stage_types
SELECT version_number, file_source, table_name, column_name, legacy_easy_data_type, stage_types.* EXCLUDE (stage_type)
FROM data_dictionary JOIN stage_types ON stage_type IS NOT DISTINCT FROM upper(legacy_easy_data_type)
