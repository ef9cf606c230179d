-- uses: converted_values, retyped_columns
-- The status and spelling of each text under each type that some query gives it.
WITH asked(raw, kind, size, scale) AS (
  SELECT raw_value, kind, column_length, decimal_places FROM mapped_values
  UNION SELECT converted, kind, column_length, decimal_places FROM converted_values
  UNION SELECT raw_value, new_kind, new_length, new_places
    FROM mapped_values JOIN retyped_columns USING (file_source, tag, table_name, column_name)
  UNION SELECT raw_value,
    unnest(['smallint', 'int', 'bigint', 'decimal', 'date', 'time', 'datetime2', 'varchar']), 38, 10
    FROM (SELECT DISTINCT raw_value FROM occurrences)),
pieces AS (
  SELECT *, trim(raw, ' ') AS bare, if(size >= 0, size, 38) AS digits, if(scale >= 0, scale, 0) AS places,
    if(regexp_full_match(bare, '[+-]?[0-9]+'), try_cast(bare AS BIGINT), NULL) AS number,
    regexp_extract(bare, '^[+-]?0*([0-9]*)', 1) AS whole, regexp_extract(bare, '\.([0-9]*[1-9])', 1) AS fraction,
    bare[1:4] <> '0000' AND try_cast(bare[1:10] AS DATE) IS NOT NULL AS is_day
  FROM asked)
SELECT (raw, kind, size, scale) AS question,
  CASE kind
    WHEN 'smallint' THEN try_cast(number AS SMALLINT)::VARCHAR
    WHEN 'int' THEN try_cast(number AS INT)::VARCHAR
    WHEN 'bigint' THEN number::VARCHAR
    WHEN 'decimal' THEN if(
      regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?') AND len(fraction) <= places AND len(whole) <= digits - places,
      if(bare[1] = '-' AND whole || fraction <> '', '-', '') || if(whole = '', '0', whole)
        || if(places > 0, '.' || rpad(fraction, places, '0'), ''), NULL)
    WHEN 'date' THEN if(regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND is_day, bare, NULL)
    WHEN 'time' THEN if(regexp_full_match(bare, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), bare, NULL)
    WHEN 'datetime2' THEN if(
      regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?') AND is_day,
      rpad(bare[1:19] || '.' || bare[21:26], 26, '0'), NULL)
    ELSE raw END AS typed_value,
  CASE WHEN typed_value IS NOT NULL THEN 'valid' WHEN bare <> '' THEN 'invalid' ELSE 'empty' END AS status,
  coalesce(kind IN ('char', 'varchar') AND size > 0 AND len(raw) > size, false) AS too_long
FROM pieces
