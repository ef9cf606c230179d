-- uses: record_model_fields
SELECT file_source, column_name, data_type, column_length, decimal_places FROM record_model_fields
