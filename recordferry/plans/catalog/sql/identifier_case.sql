-- uses: cleaned_catalog
SELECT database_name, schema_name, table_name, ordinal_position,
  if(column_name IN ('HistoryAsOfDate', 'PurgeAfterDate'), column_name,
     array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(column_name), '_')], ''))
    AS pascal_name,
  lower(pascal_name[1]) || pascal_name[2:] AS camel_name,
  upper(column_name[1]) || lower(column_name[2:]) AS capitalized_name,
  column_name || if(column_name IN ('DATE', 'TIME'), '_R', '') AS escaped_name
FROM cleaned_catalog
