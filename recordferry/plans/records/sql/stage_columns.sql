-- uses: dictionary/bookkeeping
SELECT DISTINCT file_source AS source, legacy_table_name AS stage_table, legacy_column_name AS field_name
FROM data_dictionary
WHERE version_number = 260 AND legacy_table_name IS NOT NULL AND legacy_column_name NOT IN (FROM bookkeeping)
  AND legacy_column_name NOT IN ('HistoryAsOfDate', 'PurgeAfterDate')
  AND NOT ends_with(legacy_column_name, 'RECORD_KEY')
