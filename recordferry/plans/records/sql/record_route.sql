-- uses: placements
SELECT file_source, is_history, record_key, table_name, status,
  if(is_history, concat_ws('.', nullif(tag, ''), 'HIST'), tag) AS routing_tag,
  modification_count, dts_dttmsp, create_ts, modify_ts, modify_id
FROM placements WHERE NOT is_child
