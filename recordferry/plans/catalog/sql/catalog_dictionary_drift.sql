-- uses: cleaned_catalog
WITH declared AS (
  SELECT coalesce(mfd_schema_name, '') AS schema_name, table_name, column_name,
    max(lower(sql_type)) AS declared_type, count(*) AS declarations
  FROM data_dictionary WHERE version_number = 242 GROUP BY ALL),
deployed AS (
  SELECT schema_name, table_name, column_name, max(lower(type_name)) AS deployed_type
  FROM cleaned_catalog WHERE database_name = 'WAREHOUSE' GROUP BY ALL)
SELECT schema_name, table_name, column_name,
  CASE WHEN deployed_type IS NULL THEN 'not_deployed' WHEN declarations IS NULL THEN 'not_declared'
    ELSE 'type_differs' END AS problem,
  declared_type, deployed_type
FROM declared FULL JOIN deployed USING (schema_name, table_name, column_name)
WHERE declared_type IS DISTINCT FROM deployed_type OR deployed_type IS NULL
