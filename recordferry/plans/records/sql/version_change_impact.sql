-- uses: typed_values
WITH verdicts AS (
  SELECT file_source, tag, table_name, column_name, raw_value,
    v.status = 'invalid' OR v.too_long AS failed, n.status = 'invalid' OR n.too_long AS fails
  FROM retyped_columns
  LEFT JOIN typed_values v USING (file_source, tag, table_name, column_name)
  LEFT JOIN typings n ON n.question IS NOT DISTINCT FROM (raw_value, new_kind, new_length, new_places))
SELECT file_source, tag, table_name, column_name, count(raw_value) AS value_count,
  count(raw_value) FILTER (fails AND NOT failed) AS newly_failing,
  count(raw_value) FILTER (failed AND NOT fails) AS newly_passing
FROM verdicts GROUP BY ALL
