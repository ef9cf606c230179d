-- uses: typings
SELECT file_source, table_name, column_name, count(*) AS value_count,
  count(*) FILTER (plain IS NULL) AS bad_encoding,
  count(plain) FILTER (NOT is_known) AS unknown_function,
  count(*) FILTER (status = 'invalid') AS invalid_value,
  count(plain) FILTER (is_known AND status = 'empty') AS emptied,
  count(*) FILTER (status = 'valid') AS loaded
FROM converted_values JOIN typings ON question IS NOT DISTINCT FROM (converted, kind, column_length, decimal_places)
WHERE decodes
GROUP BY ALL
