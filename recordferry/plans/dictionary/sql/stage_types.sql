-- The contract type of each upper-cased stage type in the dictionary.
SELECT stage_type,
  CASE WHEN starts_with(stage_type, 'VARCHAR') THEN 'String' WHEN ends_with(stage_type, 'INT') THEN 'Integer'
    WHEN starts_with(stage_type, 'DATETIME') THEN 'Datetime' WHEN starts_with(stage_type, 'NUMERIC') THEN 'NUMERIC'
    ELSE '' END AS data_type,
  CASE WHEN data_type = 'String' THEN if(ends_with(stage_type, 'MAX)'), -1, 255) END AS "length",
  CASE data_type WHEN 'Datetime' THEN 7 WHEN 'NUMERIC' THEN 30 END AS "precision",
  CASE data_type WHEN 'NUMERIC' THEN 0 END AS scale
FROM (SELECT DISTINCT upper(legacy_easy_data_type) AS stage_type FROM data_dictionary)
