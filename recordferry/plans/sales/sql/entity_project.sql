SELECT customer_id::VARCHAR AS partition_key, order_id::VARCHAR AS row_key, * FROM trade_orders
