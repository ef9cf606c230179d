SELECT DISTINCT version_number, file_source,
  coalesce(unnest(if(len(rectype_columns) > 0, rectype_columns, [NULL])), 'No Rectype') AS rectype
FROM data_dictionary d
JOIN stage_tables s ON s.table_name = d.legacy_table_name
SEMI JOIN (FROM data_dictionary WHERE is_history_table = 'N') USING (version_number, file_source)
