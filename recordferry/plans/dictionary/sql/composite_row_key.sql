-- uses: keyed_dictionary
SELECT version_number, file_source, table_name, column_name, 'PROD' AS partition_key, row_key FROM keyed_dictionary
WHERE source_environment = 'LEGACY'
