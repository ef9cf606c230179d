-- uses: source_entities, stage_entities, warehouse_entities, warehouse_sources
-- The entities of all four tables and all versions.
SELECT 'sources' AS store_table, partition_key, row_key, rectype AS detail, version_number,
  NULL AS table_name, NULL AS column_name
FROM source_entities
UNION ALL
SELECT 'stage_entities', partition_key, row_key, sequence_number, version_number, stage_table_name, stage_column_name
FROM stage_entities
UNION ALL
SELECT 'dw_entities', partition_key, row_key, history_table_name, version_number, table_name, column_name
FROM warehouse_entities
UNION ALL
SELECT 'dw_sources', partition_key, row_key, table_name, version_number, table_name, NULL FROM warehouse_sources
