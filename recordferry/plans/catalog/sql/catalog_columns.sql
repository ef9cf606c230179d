-- uses: table_columns
SELECT * FROM table_columns
