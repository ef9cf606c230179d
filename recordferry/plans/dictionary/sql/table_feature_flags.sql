-- uses: record_model_tables
SELECT file_source, table_name, has_reoccurs, has_tag_column, has_rectype_as_field FROM record_model_tables
