-- uses: column_definitions
WITH compared AS (
  SELECT step, file_source, table_name, column_name,
    CASE WHEN o.version_number IS NULL THEN 'added' WHEN n.version_number IS NULL THEN 'removed' ELSE 'changed' END
      AS change,
    o.sql_type AS old_type, n.sql_type AS new_type,
    if(change = 'changed', concat_ws(',',
      if(o.sql_type IS DISTINCT FROM n.sql_type, 'sql_type', NULL),
      if(o.column_length IS DISTINCT FROM n.column_length, 'column_length', NULL),
      if(o.decimal_places IS DISTINCT FROM n.decimal_places, 'decimal_places', NULL),
      if(o.translation_rule IS DISTINCT FROM n.translation_rule, 'translation_rule', NULL)), NULL) AS changed_attributes
  FROM (SELECT * REPLACE (step + 1 AS step) FROM column_definitions) o
  FULL JOIN column_definitions n USING (step, file_source, table_name, column_name))
SELECT f.version_number AS from_version, t.version_number AS to_version, c.* EXCLUDE (step)
FROM compared c JOIN version_steps f ON f.step = c.step - 1 JOIN version_steps t ON t.step = c.step
WHERE changed_attributes IS DISTINCT FROM ''
