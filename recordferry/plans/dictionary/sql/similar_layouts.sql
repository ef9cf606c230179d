-- uses: file_fields
SELECT a.file_source AS file_a, b.file_source AS file_b, count(*)::INT AS shared_fields,
  count(*) / (a.fields + b.fields - count(*)) AS similarity
FROM file_fields a JOIN file_fields b ON a.legacy_column_name = b.legacy_column_name AND a.file_source < b.file_source
GROUP BY a.file_source, b.file_source, a.fields, b.fields
HAVING 10 * count(*) >= 7 * (a.fields + b.fields - count(*))
