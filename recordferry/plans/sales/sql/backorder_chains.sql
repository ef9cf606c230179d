-- uses: load_orders
WITH RECURSIVE finished(order_id, outcome, final_order_id, hops) AS (
  SELECT order_id, if(backorder_order_id IS NULL, 'complete', 'dangling'), order_id, 0 FROM load_orders
  WHERE backorder_order_id IS NULL OR backorder_order_id NOT IN (SELECT order_id FROM trade_orders)
  UNION ALL
  SELECT o.order_id, outcome, final_order_id, hops + 1
  FROM load_orders o JOIN finished f ON o.backorder_order_id = f.order_id)
SELECT order_id, coalesce(outcome, 'loop') AS outcome, final_order_id, hops
FROM load_orders LEFT JOIN finished USING (order_id)
