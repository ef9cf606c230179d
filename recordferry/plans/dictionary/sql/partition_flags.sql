-- uses: flagged_legacy_columns
SELECT DISTINCT ON (row_id)
  version_number, file_source, table_name, column_name, rectype_reoccur_yn, is_memory_optimized, stage_reoccur_yn
FROM flagged_legacy_columns
