-- uses: table_rows, typed_values
WITH tallies AS (
  SELECT change_id, table_name AS layout_table, occurrence,
    count(typed_value) AS filled, count(*) FILTER (status = 'invalid') AS invalid
  FROM typed_values GROUP BY ALL)
SELECT file_source, table_name, count(*) AS row_count, count(DISTINCT change_id) AS record_count,
  coalesce(sum(filled), 0)::BIGINT AS filled_values, coalesce(sum(invalid), 0)::BIGINT AS invalid_values
FROM table_rows LEFT JOIN tallies USING (change_id, layout_table, occurrence)
GROUP BY ALL
