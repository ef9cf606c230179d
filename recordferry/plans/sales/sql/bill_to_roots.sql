WITH RECURSIVE rooted(customer_id, root_customer_id, depth) AS (
  SELECT customer_id, customer_id, 0 FROM trade_customers
  WHERE bill_to_customer_id IS NULL OR bill_to_customer_id = customer_id
    OR bill_to_customer_id NOT IN (SELECT customer_id FROM trade_customers)
  UNION ALL
  SELECT c.customer_id, root_customer_id, depth + 1
  FROM trade_customers c JOIN rooted r ON c.bill_to_customer_id = r.customer_id AND c.customer_id <> r.customer_id)
SELECT customer_id, root_customer_id, depth,
  nullif(count(root_customer_id) OVER (PARTITION BY root_customer_id), 0) AS family_size
FROM trade_customers LEFT JOIN rooted USING (customer_id)
