SELECT coalesce(conversion_rule, translation_rule) AS rule_code,
  CASE WHEN conversion_rule IS NULL THEN 'unknown' WHEN is_active THEN 'active' ELSE 'inactive' END AS status,
  function_name,
  count(DISTINCT (file_source, table_name, column_name)) FILTER (file_source IS NOT NULL) AS column_count,
  count(DISTINCT file_source) AS file_count
FROM conversion_rules
FULL JOIN (FROM data_dictionary WHERE version_number = 242 AND translation_rule IS NOT NULL)
  ON translation_rule = conversion_rule
GROUP BY ALL
