SELECT * REPLACE (rtrim(column_name, ' ') AS column_name, upper(rtrim(type_name, ' ')) AS type_name,
  nullif(upper(rtrim(column_default, ' ')), 'NONE') AS column_default, rtrim(is_nullable, ' ') AS is_nullable)
FROM catalog_columns
