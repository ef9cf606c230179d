-- uses: converted_values as standard_values
-- Converted values, if the caller also supplies UnpackZoned.
SELECT * REPLACE (
    is_known OR function_name = 'UnpackZoned' AS is_known,
    if(function_name = 'UnpackZoned' AND regexp_matches(plain, '[0-9]'),
      if(ends_with(plain, '-'), '-' || plain[:-2], plain), converted) AS converted),
  function_name = 'UnpackZoned' AND NOT regexp_matches(plain, '[0-9]') AS has_failed
FROM standard_values WHERE decodes
