-- uses: table_columns, map_source_types
SELECT database_name AS datastore, schema_name, table_name AS item, ordinal_position AS ordinal,
  column_name AS attribute, data_type, column_length AS "length", column_precision AS "precision",
  column_scale AS scale, column_default AS default_value, is_nullable IS NOT DISTINCT FROM 'NO' AS required
FROM table_columns JOIN map_source_types USING (database_name, schema_name, table_name, ordinal_position)
