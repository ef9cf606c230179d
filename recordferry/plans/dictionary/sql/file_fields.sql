-- uses: bookkeeping
SELECT *, count(*) OVER (PARTITION BY file_source) AS fields
FROM (SELECT DISTINCT file_source, legacy_column_name FROM data_dictionary
      WHERE version_number = 242 AND NOT ends_with(file_source, '_HIST')
        AND legacy_column_name NOT IN (FROM bookkeeping) AND NOT ends_with(legacy_column_name, 'RECORD_KEY'))
