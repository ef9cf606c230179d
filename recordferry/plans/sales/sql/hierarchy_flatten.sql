-- uses: load_orders, latest_lines
SELECT customer_id, customer_category_name AS category_name, order_id, order_date,
  order_line_id, stock_item_id, quantity, unit_price
FROM trade_customers
LEFT JOIN customer_categories USING (customer_category_id)
LEFT JOIN load_orders USING (customer_id)
LEFT JOIN latest_lines USING (order_id)
