SELECT 'PROD' AS partition_key, conversion_rule AS row_key, function_name, rule_description, is_active::INT AS is_active
FROM conversion_rules
