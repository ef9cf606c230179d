-- uses: load_orders
SELECT row_number() OVER (ORDER BY partition_key, row_key) AS "position", partition_key, row_key, order_date
FROM load_orders
