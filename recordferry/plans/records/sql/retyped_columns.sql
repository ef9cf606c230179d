-- uses: data_columns
SELECT file_source, tag, table_name, column_name,
  n.kind AS new_kind, n.column_length AS new_length, n.decimal_places AS new_places
FROM data_columns o JOIN layout_versions n USING (file_source, tag, table_name, column_name)
WHERE n.version_number = 243
  AND (o.kind, o.column_length, o.decimal_places) IS DISTINCT FROM (n.kind, n.column_length, n.decimal_places)
