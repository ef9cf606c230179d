-- uses: load_sales_store
SELECT store_table, rows_read, entity_count AS rows_written FROM load_sales_store
