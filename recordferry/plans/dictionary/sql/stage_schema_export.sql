-- uses: stage_contract
WITH items AS (
  SELECT file_source, is_child,
    'item ' || item || ' {"Schema" : "Legacy", "File" : "' || file_source || '" }' || chr(10)
      || string_agg(concat_ws(' ', attribute, data_type, 'length ' || "length", 'precision ' || "precision",
                              'scale ' || scale, if(is_base64, '{"isBase64" : "1"}', NULL)), chr(10) ORDER BY ordinal)
      AS body
  FROM stage_contract GROUP BY file_source, is_child, item)
SELECT file_source,
  string_agg(body, chr(10) ORDER BY is_child) || repeat(chr(10) || 'end_item', count(*)) AS schema_text
FROM items GROUP BY file_source
