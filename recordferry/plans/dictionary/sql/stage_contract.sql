-- uses: stage_items, stage_types
WITH items AS (FROM stage_items WHERE version_number = 260),
attributes AS (
  SELECT file_source, is_child, item, parent_item, '' AS row_key, envelope.*, false AS is_base64
  FROM items, LATERAL (VALUES
    (1, if(is_child, file_source || '_RECORD_KEY', 'RECORD_KEY'), 'numeric', NULL, 30, 0),
    (2, 'DTS_DTTMSP', 'integer', NULL, NULL, NULL),
    (3, rectype, 'string', 255, NULL, NULL),
    (5, 'SOURCEDELETED', 'boolean', NULL, NULL, NULL),
    (6, 'Create_TS', 'datetime', 7, NULL, NULL),
    (7, 'Modify_TS', 'datetime', 7, NULL, NULL),
    (8, 'Modify_ID', 'string', 20, NULL, NULL)) AS envelope(place, attribute, data_type, "length", "precision", scale)
  WHERE place <> 3 OR has_rectype
  UNION ALL
  SELECT file_source, is_child, item, parent_item, row_key, 4,
    stage_column_name || if(stage_column_name IN ('DATE', 'TIME'), '_R', ''),
    stage_types.* EXCLUDE (stage_type), coalesce(is_base64, 0) <> 0
  FROM source_stage_columns
  JOIN items USING (version_number, file_source, is_child)
  JOIN stage_types ON stage_type IS NOT DISTINCT FROM stage_easy_data_type)
SELECT file_source, is_child,
  (row_number() OVER (PARTITION BY file_source, is_child ORDER BY place, row_key))::INT AS ordinal,
  item, parent_item, attribute, data_type, "length", "precision", scale, is_base64
FROM attributes
