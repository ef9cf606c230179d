-- uses: model_uses
SELECT row_key, file_source, table_name, rectype, column_name, java_name, sql_type AS data_type,
  column_length, decimal_places, occurs
FROM model_uses
