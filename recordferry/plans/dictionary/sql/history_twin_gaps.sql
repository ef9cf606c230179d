-- uses: history_matches
SELECT DISTINCT file_source, table_name, column_name,
  CASE WHEN count(history_table_name) = 0 THEN 'no_counterpart' ELSE 'type_differs' END AS problem
FROM history_matches
WHERE version_number = 242 AND has_history_group = 'Y'
GROUP BY row_id, file_source, table_name, column_name
HAVING NOT bool_or(history_definition IS NOT DISTINCT FROM (lower(sql_type), column_length, decimal_places))
