WITH candidates(candidate, partition_key) AS (
  SELECT 'trade_orders.customer_id', customer_id::VARCHAR FROM trade_orders
  UNION ALL SELECT 'trade_order_lines.order_id', order_id::VARCHAR FROM trade_order_lines
  UNION ALL SELECT 'trade_order_lines.stock_item_id', stock_item_id::VARCHAR FROM trade_order_lines
  UNION ALL SELECT 'legacy_records.file_source', file_source FROM legacy_records)
SELECT candidate, partition_key, count(*) AS row_estimate FROM candidates
WHERE partition_key IS NOT NULL
GROUP BY candidate, partition_key
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY candidate)
