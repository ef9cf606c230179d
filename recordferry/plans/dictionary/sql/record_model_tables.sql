-- uses: table_boundaries
SELECT file_source, table_name,
  array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(table_name), '_')], '') AS java_name,
  lower(java_name[1]) || java_name[2:] AS model_name, rectype, has_history,
  if(list_contains(table_names, table_name || '_REOCCUR'), 'Y', 'N') AS has_reoccurs,
  if(list_contains(column_names, file_source || '_TAG'), 'Y', 'N') AS has_tag_column,
  if(list_contains(column_names, 'RECTYPE'), 'Y', 'N') AS has_rectype_as_field
FROM table_boundaries
JOIN (SELECT file_source, list(table_name) AS table_names, list(column_name) AS column_names
      FROM model_uses GROUP BY ALL) USING (file_source)
