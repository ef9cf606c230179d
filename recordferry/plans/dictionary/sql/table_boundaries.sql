-- uses: model_uses
SELECT DISTINCT ON (file_source, table_name)
  file_source, table_name, row_key AS first_row_key, rectype, has_history_group AS has_history
FROM model_uses
WHERE NOT ends_with(table_name, 'REOCCUR')
ORDER BY row_key
