-- uses: converted_values
SELECT file_source, is_history, record_key, table_name, column_name, occurrence, function_name, converted, is_known
FROM converted_values WHERE NOT decodes
