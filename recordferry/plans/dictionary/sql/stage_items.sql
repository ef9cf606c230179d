-- uses: source_stage_columns
WITH items AS (
  SELECT version_number, file_source, is_child, rectype, arg_max(stage_table_name, row_key) AS item,
    count(*) AS column_count
  FROM source_stage_columns GROUP BY ALL)
SELECT i.*, b.item AS parent_item, i.rectype <> 'No Rectype' AS has_rectype
FROM items i
LEFT JOIN items b ON b.version_number = i.version_number AND b.file_source = i.file_source AND b.is_child < i.is_child
