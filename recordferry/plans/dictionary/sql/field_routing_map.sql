-- uses: table_boundaries
WITH routes AS (
  SELECT u.file_source, u.rectype, u.column_name, t.table_name AS base, t.has_history, ending
  FROM table_boundaries t, unnest(['', '_REOCCUR']) AS endings(ending), model_uses u
  WHERE u.file_source = t.file_source AND u.table_name = t.table_name || ending)
SELECT file_source, if(rectype = 'No Rectype', '', rectype) AS routing_tag, column_name,
  base || ending AS table_name, ending <> '' AS is_child
FROM routes
UNION
SELECT file_source, if(rectype = 'No Rectype', 'HIST', rectype || '.HIST'), column_name,
  base || '_HIST' || ending, ending <> ''
FROM routes WHERE has_history = 'Y'
