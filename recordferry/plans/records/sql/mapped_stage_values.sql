-- uses: stage_values, layout_versions
-- The staged values of live records that a layout of version 260 accepts, under each column that takes them.
WITH judged_columns AS (
  SELECT *, bool_or(NOT is_child) OVER layout AS has_base, bool_or(has_history_group = 'Y') OVER layout AS has_history
  FROM layout_versions WHERE version_number = 260 WINDOW layout AS (PARTITION BY file_source, tag))
SELECT * FROM (
  SELECT DISTINCT file_source, is_history, record_key, tag, field_name, occurrence, raw_value
  FROM stage_values WHERE NOT source_deleted)
JOIN judged_columns USING (file_source, tag, field_name)
WHERE is_data AND has_base AND (has_history OR NOT is_history) AND (is_child OR occurrence = 1)
