-- uses: dictionary/bookkeeping
-- The layout columns of all versions.
SELECT DISTINCT ON (version_number, file_source, tag, table_name, column_name)
  *, legacy_column_name AS field_name, lower(sql_type) AS kind,
  ends_with(table_name, '_REOCCUR') AS is_child, NOT ends_with(column_name, 'RECORD_KEY') AS is_data
FROM (SELECT *, coalesce(nullif(nullif(record_type, 'Blank Rectype'), 'No Rectype'), '') AS tag FROM data_dictionary)
WHERE source_environment = 'LEGACY' AND is_history_table IS DISTINCT FROM 'Y' AND column_name NOT IN (FROM bookkeeping)
ORDER BY ALL NULLS FIRST
