SELECT version_number, file_source, table_name, column_name, translation_rule,
  coalesce(function_name, 'No Rule') AS function_name
FROM data_dictionary LEFT JOIN conversion_rules ON translation_rule = conversion_rule
