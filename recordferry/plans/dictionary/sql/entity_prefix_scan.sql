-- uses: release_entities
SELECT store_table, partition_key, row_key, table_name, column_name FROM release_entities
WHERE partition_key = 'PROD' AND row_key >= '242-WAYBILL' AND row_key < '242-WAYBILL.'
