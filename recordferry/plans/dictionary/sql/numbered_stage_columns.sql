-- uses: group_distinct
SELECT *, row_number() OVER (
    PARTITION BY version_number
    ORDER BY stage_table_name, stage_column_name, row_key, stage_easy_data_type NULLS FIRST,
      is_base64 NULLS FIRST, is_history NULLS FIRST, mfd_schema_name NULLS FIRST) AS "position",
  (("position" - 1) % 100)::VARCHAR AS sequence_number
FROM group_distinct
