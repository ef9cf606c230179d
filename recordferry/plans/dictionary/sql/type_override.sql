SELECT version_number, file_source, table_name, column_name, sql_type,
  coalesce((SELECT max(upper(coalesce(o.data_type, d.sql_type))) FROM type_overrides o
            WHERE o.file_source = d.file_source AND o.column_name = d.column_name), upper(sql_type)) AS java_data_type
FROM data_dictionary d
