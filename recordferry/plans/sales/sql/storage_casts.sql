SELECT order_id::VARCHAR AS partition_key, order_line_id::VARCHAR AS row_key,
  * REPLACE (unit_price::VARCHAR AS unit_price, tax_rate::VARCHAR AS tax_rate)
FROM trade_order_lines
