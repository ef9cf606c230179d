WITH roots AS (
    SELECT DISTINCT n_nationkey AS root_id FROM nation
), customers AS (
    SELECT c_custkey AS row_id, c_nationkey AS parent_id, c_acctbal AS amount, root_id
    FROM customer LEFT JOIN roots ON c_nationkey = root_id
), placed_orders AS (
    SELECT o_orderkey AS row_id, o_custkey AS parent_id, o_totalprice AS amount, root_id
    FROM orders LEFT JOIN customers ON o_custkey = customers.row_id
), children AS (
    SELECT 'customer' AS item, * FROM customers
    UNION ALL SELECT 'orders', * FROM placed_orders
    UNION ALL SELECT 'supplier', s_suppkey, s_nationkey, s_acctbal, root_id FROM supplier LEFT JOIN roots ON s_nationkey = root_id
    UNION ALL SELECT 'lineitem', l_linenumber, l_orderkey, l_extendedprice, root_id
    FROM lineitem LEFT JOIN placed_orders ON l_orderkey = row_id
)
SELECT item, row_id::BIGINT AS row_id, parent_id::BIGINT AS parent_id, amount, root_id::BIGINT AS root_id,
       if(root_id IS NULL, NULL,
          (row_number() OVER (PARTITION BY item, parent_id ORDER BY row_id NULLS FIRST, amount NULLS FIRST) - 1) // 10
       )::INTEGER AS page
FROM children
UNION ALL SELECT 'nation', n_nationkey, NULL, NULL, n_nationkey, 0 FROM nation
