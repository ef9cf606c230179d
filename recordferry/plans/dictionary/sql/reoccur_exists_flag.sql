-- uses: flagged_base_columns
SELECT version_number, file_source, table_name, column_name, record_type, dw_rectype_reoccur FROM flagged_base_columns
