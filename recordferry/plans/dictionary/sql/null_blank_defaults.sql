SELECT version_number, file_source, table_name, column_name,
  coalesce(nullif(record_type, ''), 'No Rectype') AS record_type,
  coalesce(nullif(record_type_translated, ''), 'No Rectype Value') AS rectype_value,
  coalesce(nullif(nullif(record_type, 'Blank Rectype'), 'No Rectype'), '') AS tag
FROM data_dictionary
