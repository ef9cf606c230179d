WITH texts AS (
    SELECT 'customer_categories' AS table_name, COLUMNS(*)::VARCHAR FROM customer_categories
    UNION ALL BY NAME SELECT 'cities' AS table_name, COLUMNS(*)::VARCHAR FROM cities
    UNION ALL BY NAME SELECT 'trade_customers' AS table_name, COLUMNS(*)::VARCHAR FROM trade_customers
    UNION ALL BY NAME SELECT 'trade_orders' AS table_name, COLUMNS(*)::VARCHAR
    FROM (FROM trade_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1)
    UNION ALL BY NAME SELECT 'trade_order_lines' AS table_name, COLUMNS(*)::VARCHAR
    FROM (FROM trade_order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
), cells AS (
    SELECT table_name, column_name, value, data_type = 'VARCHAR' AS is_text
    FROM (FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name))))
    JOIN information_schema.columns USING (table_name, column_name)
    WHERE data_type IN ('VARCHAR', 'TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
), profiled AS (
    SELECT *, count(value) OVER own AS filled, count(DISTINCT value) OVER own = count(*) OVER own AS is_parent
    FROM cells WINDOW own AS (PARTITION BY table_name, column_name)
), links AS (
    SELECT child.table_name AS child_table, child.column_name AS child_column,
           parent.table_name AS parent_table, parent.column_name AS parent_column,
           min(child.filled) AS child_rows, child_rows - count(*) AS orphan_rows,
           count(DISTINCT value) AS matched_values, min(parent.filled) AS parent_rows
    FROM profiled child JOIN profiled parent USING (value, is_text)
    WHERE parent.is_parent AND (child.table_name, child.column_name) != (parent.table_name, parent.column_name)
    GROUP BY 1, 2, 3, 4
    HAVING 10 * count(*) >= 9 * child_rows
)
SELECT * EXCLUDE is_named_alike, is_named_alike AND row_number() OVER (
    PARTITION BY child_table, is_named_alike ORDER BY orphan_rows, parent_table, parent_column
) = 1 AS is_proposed
FROM (SELECT *, child_column = parent_column AND child_table != parent_table AS is_named_alike FROM links)
