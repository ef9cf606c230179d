-- The columns of history tables, under the name of the file whose history they keep.
SELECT version_number, file_source[:-6] AS file_source, column_name, occurrence_flag,
  coalesce(record_type, 'blank') AS history_type, 'Y' AS has_history_group,
  table_name AS history_table_name, (lower(sql_type), column_length, decimal_places) AS history_definition
FROM data_dictionary
WHERE is_history_table = 'Y' AND ends_with(file_source, '_HIST')
