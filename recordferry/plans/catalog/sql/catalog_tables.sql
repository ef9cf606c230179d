-- uses: table_columns
SELECT DISTINCT database_name, schema_name, table_name FROM table_columns
