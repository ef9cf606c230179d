-- uses: live_records, layouts
-- Each live record with each table that takes it, or with the empty name if it is rejected.
WITH judged AS (
  SELECT *, CASE WHEN has_base IS NOT TRUE THEN 'no_layout' WHEN is_history AND NOT has_history THEN 'no_history'
    ELSE 'routed' END AS status
  FROM live_records LEFT JOIN layouts USING (file_source, tag))
SELECT *, ends_with(layout_table, '_REOCCUR') AS is_child,
  if(is_history AND status = 'routed', regexp_replace(layout_table, '(_REOCCUR)?$', '_HIST\1'), layout_table)
    AS table_name
FROM (SELECT *, unnest(if(status = 'routed', table_names, [''])) AS layout_table FROM judged)
