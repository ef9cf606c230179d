WITH cells AS (
  SELECT 'trade_customers' AS table_name, *
  FROM (SELECT customer_category_id AS parent_id, customer_id AS row_id, COLUMNS(*)::VARCHAR FROM trade_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (parent_id, row_id))))
  UNION ALL SELECT 'trade_orders', *
  FROM (SELECT customer_id AS parent_id, order_id AS row_id, COLUMNS(*)::VARCHAR FROM trade_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (parent_id, row_id))))
  UNION ALL SELECT 'trade_order_lines', *
  FROM (SELECT order_id AS parent_id, order_line_id AS row_id, COLUMNS(*)::VARCHAR FROM trade_order_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (parent_id, row_id)))))
SELECT table_name, parent_id, row_id, column_name, if(cell IS NULL, 'missing', 'too_long') AS violation,
  count(*) AS row_count
FROM cells
WHERE cell IS NULL AND column_name NOT IN (
    'buying_group_id', 'alternate_contact_person_id', 'credit_limit', 'delivery_location', 'delivery_run',
    'run_position', 'delivery_address_line2', 'postal_address_line2', 'picked_by_person_id', 'backorder_order_id',
    'picking_completed_when', 'customer_purchase_order_number', 'comments', 'delivery_instructions',
    'internal_comments', 'unit_price')
  OR len(cell) > CASE
    WHEN column_name IN ('customer_name', 'description') THEN 100
    WHEN column_name IN ('phone_number', 'fax_number', 'customer_purchase_order_number') THEN 20
    WHEN column_name IN ('delivery_run', 'run_position') THEN 5
    WHEN column_name IN ('comments', 'delivery_instructions', 'internal_comments') THEN 8000
    WHEN column_name = 'website_url' THEN 256
    WHEN contains(column_name, 'address_line') THEN 60
    WHEN ends_with(column_name, 'postal_code') THEN 10 END
GROUP BY ALL
UNION ALL
SELECT DISTINCT table_name, parent_id, row_id, '', 'duplicate_key', count(*)
FROM cells GROUP BY table_name, parent_id, row_id, column_name HAVING count(*) > 1
