-- uses: publish_dw_entities, active_sources, bookkeeping
SELECT *, if(record_type = 'Blank Rectype', 'No Rectype', record_type) AS rectype,
  if(occurrence_flag = 1, 'Y', 'N') AS occurs,
  if(column_name IN ('HistoryAsOfDate', 'PurgeAfterDate'), column_name,
     array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(column_name), '_')], '')) AS java_name
FROM publish_dw_entities SEMI JOIN active_sources USING (file_source)
WHERE is_history_table IS DISTINCT FROM 'Y' AND column_name NOT IN (FROM bookkeeping)
