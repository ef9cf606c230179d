-- uses: load_customer_categories, load_customers, load_orders, load_order_lines
WITH partitions(store_table, partition_key, size) AS (
  SELECT 'customer_categories', partition_key, count(*) FROM load_customer_categories GROUP BY ALL
  UNION ALL SELECT 'customers', partition_key, count(*) FROM load_customers GROUP BY ALL
  UNION ALL SELECT 'orders', partition_key, count(*) FROM load_orders GROUP BY ALL
  UNION ALL SELECT 'order_lines', partition_key, count(*) FROM load_order_lines GROUP BY ALL),
sources(store_table, rows_read) AS (
  SELECT 'customer_categories', count(*) FROM customer_categories
  UNION ALL SELECT 'customers', count(*) FROM trade_customers
  UNION ALL SELECT 'orders', count(*) FROM trade_orders
  UNION ALL SELECT 'order_lines', count(*) FROM trade_order_lines)
SELECT store_table, rows_read, coalesce(sum(size), 0)::BIGINT AS entity_count, count(size) AS partition_count,
  coalesce(sum((size + 99) // 100), 0)::BIGINT AS batch_count
FROM sources LEFT JOIN partitions USING (store_table) GROUP BY ALL
