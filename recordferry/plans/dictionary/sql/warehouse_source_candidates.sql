-- uses: flagged_base_columns
SELECT 'PROD' AS partition_key, concat_ws('-', version_number, file_source, rectype_value) AS row_key,
  record_type, rectype_value, mfd_schema_name AS dw_schema_name, dw_rectype_reoccur, table_name, is_history_table,
  version_number
FROM (SELECT *, coalesce(nullif(record_type_translated, ''), 'No Rectype Value') AS rectype_value
      FROM flagged_base_columns)
