-- uses: record_model_fields
SELECT file_source, column_name, data_type AS first_type,
  if(data_type IN ('DATE', 'TIME', 'CHAR') AND EXISTS (
       FROM model_uses u
       WHERE u.file_source = f.file_source AND u.column_name = f.column_name AND u.sql_type = 'VARCHAR'),
     'VARCHAR', data_type) AS widened_type
FROM record_model_fields f
