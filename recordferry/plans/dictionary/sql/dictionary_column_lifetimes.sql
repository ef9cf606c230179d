-- uses: column_definitions
WITH runs AS (
  SELECT *, step - row_number() OVER (
    PARTITION BY file_source, table_name, column_name, sql_type, column_length, decimal_places, translation_rule
    ORDER BY step) AS run
  FROM column_definitions)
SELECT file_source, table_name, column_name, min(version_number) AS first_version, max(version_number) AS last_version,
  sql_type, column_length, decimal_places, translation_rule,
  max(step) = (SELECT max(step) FROM version_steps) AS is_open
FROM runs
GROUP BY file_source, table_name, column_name, sql_type, column_length, decimal_places, translation_rule, run
