-- uses: load_customers, load_orders, latest_lines
SELECT CASE grouping(c.partition_key, c.row_key) WHEN 0 THEN 'customer' WHEN 1 THEN 'category' ELSE 'all' END AS level,
  coalesce(c.row_key, c.partition_key, '') AS group_key,
  count(DISTINCT order_id) AS order_count, count(order_line_id) AS line_count,
  coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
  coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0) AS total_amount
FROM load_customers c LEFT JOIN load_orders o ON o.partition_key = c.row_key LEFT JOIN latest_lines USING (order_id)
GROUP BY ROLLUP (c.partition_key, c.row_key)
