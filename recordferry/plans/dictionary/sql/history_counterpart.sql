-- uses: history_matches
SELECT version_number, file_source, table_name, column_name, max(history_table_name) AS history_table_name
FROM history_matches
GROUP BY row_id, version_number, file_source, table_name, column_name
