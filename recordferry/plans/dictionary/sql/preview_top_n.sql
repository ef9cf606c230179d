-- uses: history_rectype_flag
WITH snapshot AS (FROM data_dictionary WHERE is_current),
ordinary AS (
  SELECT DISTINCT 'N' AS branch, file_source,
    coalesce(unnest(if(len(rectype_columns) > 0, rectype_columns, [NULL])), 'No Rectype') AS rectype
  FROM snapshot d JOIN stage_tables s ON s.table_name = d.legacy_table_name
  WHERE file_source IN (SELECT file_source FROM snapshot WHERE is_history_table = 'N')
  ORDER BY ALL LIMIT 2),
history AS (
  SELECT DISTINCT 'Y', file_source, rectype FROM history_rectype_flag
  WHERE file_source IN (SELECT file_source FROM snapshot WHERE is_history_table = 'Y')
  ORDER BY ALL LIMIT 1)
SELECT branch, 'PROD' AS partition_key, file_source AS row_key, rectype, 1 AS is_active
FROM (FROM ordinary UNION ALL FROM history)
