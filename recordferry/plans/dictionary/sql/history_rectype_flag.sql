SELECT DISTINCT version_number, file_source,
  if(count(record_type) OVER (PARTITION BY file_source) > 0, 'RECTYPE', 'No Rectype') AS rectype
FROM data_dictionary
WHERE is_history_table = 'Y'
