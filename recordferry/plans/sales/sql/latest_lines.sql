SELECT DISTINCT ON (order_line_id) * FROM trade_order_lines ORDER BY last_edited_when DESC
