SELECT 'SALES' AS partition_key, customer_category_id::VARCHAR AS row_key, * FROM customer_categories
