-- uses: load_orders
SELECT partition_key, row_key, order_date, comments, last_edited_when FROM load_orders
WHERE partition_key = (
  SELECT partition_key FROM load_orders GROUP BY partition_key ORDER BY count(*) DESC, partition_key LIMIT 1)
