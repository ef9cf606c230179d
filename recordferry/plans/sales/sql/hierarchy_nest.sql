-- uses: load_orders, latest_lines
WITH line_lists AS (
  SELECT order_id, list(struct_pack(order_line_id, stock_item_id, quantity, unit_price) ORDER BY order_line_id) AS lines
  FROM latest_lines GROUP BY order_id),
paged AS (
  SELECT customer_id, order_id, order_date, coalesce(lines, []) AS lines,
    (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) - 1) // 100 AS page
  FROM load_orders LEFT JOIN line_lists USING (order_id)),
pages AS (
  SELECT customer_id, page, list(struct_pack(order_id, order_date, lines) ORDER BY order_id) AS members
  FROM paged GROUP BY ALL)
SELECT customer_id, coalesce(page, 0)::INT AS page, customer_name, customer_category_name AS category_name,
  coalesce(members, []) AS orders
FROM trade_customers LEFT JOIN customer_categories USING (customer_category_id) LEFT JOIN pages USING (customer_id)
