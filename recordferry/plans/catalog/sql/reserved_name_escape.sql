-- uses: identifier_case
SELECT database_name, schema_name, table_name, ordinal_position, escaped_name,
  if(ends_with(column_name, '_R'), pascal_name[:-2], pascal_name) AS accessor_name
FROM identifier_case JOIN cleaned_catalog USING (database_name, schema_name, table_name, ordinal_position)
