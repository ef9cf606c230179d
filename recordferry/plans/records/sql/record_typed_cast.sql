-- uses: typed_values
SELECT file_source, is_history, record_key, table_name, column_name, occurrence, status, typed_value FROM typed_values
