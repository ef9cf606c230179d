-- uses: keyed_dictionary, history_columns
-- Each dictionary row, numbered, with every history column that matches it.
SELECT *
FROM (SELECT *, row_number() OVER () AS row_id, coalesce(record_type, 'blank') AS history_type FROM keyed_dictionary)
LEFT JOIN history_columns
  USING (version_number, file_source, column_name, occurrence_flag, history_type, has_history_group)
