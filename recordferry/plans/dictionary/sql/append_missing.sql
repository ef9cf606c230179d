SELECT file_source, table_name, column_name, version_number, sql_type, sequence_number
FROM data_dictionary
WHERE version_number IN (242, 243)
QUALIFY version_number = max(version_number) OVER (PARTITION BY file_source, table_name, column_name)
