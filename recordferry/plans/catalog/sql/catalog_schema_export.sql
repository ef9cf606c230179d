-- uses: catalog_contract
SELECT datastore, schema_name, item,
  (row_number() OVER (PARTITION BY datastore ORDER BY schema_name, item))::INT AS "position",
  concat_ws(chr(10),
    'item ' || item || ' {"Schema": "' || schema_name || '"}',
    string_agg(concat_ws(' ', attribute, data_type, '(' || "length" || ')', 'PRECISION ' || "precision",
                         'SCALE ' || scale, 'DEFAULT ' || nullif(default_value, ''),
                         if(required, '{"Req": True}', NULL)), chr(10) ORDER BY ordinal),
    'end_item') AS item_text
FROM catalog_contract GROUP BY datastore, schema_name, item
