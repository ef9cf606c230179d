-- uses: source_entities, stage_entities, bookkeeping
SELECT e.*, s.row_key AS file_source, s.rectype, ends_with(stage_table_name, '_REOCCUR') AS is_child
FROM source_entities s
JOIN stage_entities e ON e.row_key >= s.version_number || '-' || s.row_key
  AND e.row_key < s.version_number || '-' || s.row_key || '.'
WHERE stage_column_name NOT IN (FROM bookkeeping) AND NOT ends_with(stage_column_name, 'RECORD_KEY')
  AND stage_column_name NOT IN ('HistoryAsOfDate', 'PurgeAfterDate', s.rectype)
