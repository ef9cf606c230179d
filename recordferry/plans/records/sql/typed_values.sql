-- uses: typings
SELECT * FROM mapped_values
JOIN typings ON question IS NOT DISTINCT FROM (raw_value, kind, column_length, decimal_places)
