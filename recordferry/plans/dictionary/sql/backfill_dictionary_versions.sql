-- uses: release_entities
SELECT store_table, partition_key, row_key, detail FROM release_entities
