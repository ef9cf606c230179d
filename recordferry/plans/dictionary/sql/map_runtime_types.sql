-- uses: record_model_fields
SELECT file_source, column_name, if(ends_with(column_name, '_R'), java_name[:-2], java_name) AS accessor_name,
  CASE data_type WHEN 'INT' THEN 'int' WHEN 'SMALLINT' THEN 'int' WHEN 'BIGINT' THEN 'long'
    WHEN 'VARCHAR' THEN 'string' WHEN 'DATETIME2' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIME' THEN 'time'
    WHEN 'CHAR' THEN if(column_length = 1, 'char', 'string')
    WHEN 'DECIMAL' THEN if(column_length = 28, 'long', if(decimal_places = 0, 'int', 'double'))
  END AS runtime_type,
  occurs = 'Y' AS is_indexed
FROM record_model_fields
