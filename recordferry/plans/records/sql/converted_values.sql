-- uses: decodings
-- Each mapped value after its rule, with and without decoding it first. DuckDB upper-cases one letter at a time.
SELECT m.*, decodes, coalesce(r.function_name, 'No Rule') AS function_name,
  if(decodes AND is_base64 = 1, decoded, raw_value) AS plain,
  CASE coalesce(r.function_name, 'No Rule')
    WHEN 'No Rule' THEN plain WHEN 'TrimSpaces' THEN trim(plain, ' ')
    WHEN 'UpperCase' THEN upper(replace(plain, 'ß', 'SS')) WHEN 'LowerCase' THEN lower(plain)
    WHEN 'DigitsOnly' THEN regexp_replace(plain, '[^0-9]', '', 'g')
    WHEN 'BlankToNull' THEN if(trim(plain, ' ') = '', NULL, plain) END AS converted,
  coalesce(r.function_name, 'No Rule')
    IN ('No Rule', 'TrimSpaces', 'UpperCase', 'LowerCase', 'DigitsOnly', 'BlankToNull') AS is_known
FROM mapped_values m
LEFT JOIN decodings USING (raw_value)
LEFT JOIN conversion_rules r ON translation_rule = conversion_rule, unnest([false, true]) AS modes(decodes)
