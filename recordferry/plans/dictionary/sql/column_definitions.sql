-- uses: version_steps
SELECT DISTINCT ON (file_source, table_name, column_name, version_number)
  file_source, table_name, column_name, version_number, step,
  lower(sql_type) AS sql_type, column_length, decimal_places, translation_rule
FROM data_dictionary JOIN version_steps USING (version_number)
ORDER BY ALL DESC NULLS LAST
