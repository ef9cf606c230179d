-- uses: load_orders, latest_lines
SELECT 'customer_category' AS relation, customer_id AS child_id, customer_category_id AS parent_id
FROM trade_customers ANTI JOIN customer_categories USING (customer_category_id)
UNION ALL
SELECT 'customer_city', customer_id, delivery_city_id
FROM trade_customers ANTI JOIN cities ON city_id = delivery_city_id
UNION ALL
SELECT 'order_customer', order_id, customer_id FROM load_orders ANTI JOIN trade_customers USING (customer_id)
UNION ALL
SELECT 'line_order', order_line_id, order_id FROM latest_lines ANTI JOIN trade_orders USING (order_id)
