-- uses: record_model_fields
SELECT file_source, column_name, occurs FROM record_model_fields
