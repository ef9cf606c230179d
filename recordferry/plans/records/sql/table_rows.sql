-- uses: placements, column_occurrences
SELECT p.*, unnest(generate_series(1, if(is_child, highest, 1)))::INT AS occurrence
FROM placements p
LEFT JOIN (SELECT change_id, table_name AS layout_table, max(occurrence) AS highest
           FROM column_occurrences GROUP BY ALL)
  USING (change_id, layout_table)
