-- uses: mapped_values
-- What each raw text of a base64 column decodes to.
SELECT raw_value, regexp_replace(raw_value, '[ \t\r\n]', '', 'g') AS packed,
  regexp_full_match(packed, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS well_formed,
  if(well_formed, try(decode(from_base64(packed))), NULL) AS decoded
FROM (SELECT DISTINCT raw_value FROM mapped_values WHERE is_base64 = 1)
