-- uses: bookkeeping
SELECT profile, version_number, file_source, table_name, column_name
FROM data_dictionary, unnest(['stage', 'single_table', 'record_model', 'stage_contract']) AS profiles(profile)
WHERE CASE profile
  WHEN 'stage' THEN legacy_column_name NOT IN ('Modification_Count', 'Distributed_KEY')
    AND legacy_table_name IS NOT NULL
  WHEN 'single_table' THEN legacy_column_name NOT IN ('Modification_Count', 'Distributed_KEY')
    AND legacy_column_name NOT LIKE '%RECORD_KEY'
  WHEN 'record_model' THEN is_history_table IS DISTINCT FROM 'Y' AND column_name NOT IN (FROM bookkeeping)
  ELSE legacy_table_name IS NOT NULL AND legacy_column_name NOT IN (FROM bookkeeping)
    AND legacy_column_name NOT IN ('HistoryAsOfDate', 'PurgeAfterDate')
    AND NOT ends_with(legacy_column_name, 'RECORD_KEY')
END
