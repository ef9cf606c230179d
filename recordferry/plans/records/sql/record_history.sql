-- uses: table_rows
WITH sides AS (
  SELECT file_source, record_key, is_history, modification_count,
    min(table_name) FILTER (NOT is_child) AS base, count(*) FILTER (is_child) AS child_rows
  FROM table_rows WHERE status = 'routed' GROUP BY ALL)
SELECT file_source, record_key,
  CASE WHEN h.base IS NULL THEN 'current' WHEN c.base IS NULL THEN 'history' ELSE 'both' END AS presence,
  c.base AS current_table, c.modification_count AS current_modification_count, c.child_rows AS current_child_rows,
  h.base AS history_table, h.modification_count AS history_modification_count, h.child_rows AS history_child_rows
FROM (FROM sides WHERE NOT is_history) c FULL JOIN (FROM sides WHERE is_history) h USING (file_source, record_key)
