-- uses: history_matches
-- The legacy rows with the flags of their record type and file.
SELECT * EXCLUDE (is_memory_optimized),
  if(bool_or(ends_with(table_name, 'REOCCUR')) OVER per_type, 'Y', 'N') AS rectype_reoccur_yn,
  if(bool_or(is_memory_optimized = 1) OVER per_type, 'Y', 'N') AS is_memory_optimized,
  if(bool_or(ends_with(legacy_table_name, 'REOCCUR')) OVER per_file, 'Y', 'N') AS stage_reoccur_yn
FROM history_matches
WHERE source_environment = 'LEGACY'
WINDOW per_type AS (PARTITION BY version_number, file_source, record_type),
  per_file AS (PARTITION BY version_number, file_source)
