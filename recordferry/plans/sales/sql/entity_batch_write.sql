-- uses: load_orders, load_order_lines
WITH entities AS (
  SELECT 'orders' AS store_table, partition_key, row_key FROM load_orders
  UNION ALL SELECT 'order_lines', partition_key, row_key FROM load_order_lines)
SELECT store_table, partition_key, batch_number, count(*)::INT AS entity_count,
  min(row_key) AS first_row_key, max(row_key) AS last_row_key
FROM (SELECT *,
        (row_number() OVER (PARTITION BY store_table, partition_key ORDER BY row_key) - 1) // 100 AS batch_number
      FROM entities)
GROUP BY ALL
