-- uses: live_records, occurrences, layouts, data_columns
WITH strays AS (
  SELECT file_source, tag, field_name, count(DISTINCT change_id) AS record_count
  FROM live_records JOIN occurrences USING (change_id)
  SEMI JOIN layouts USING (file_source, tag) ANTI JOIN data_columns USING (file_source, tag, field_name)
  GROUP BY ALL)
SELECT DISTINCT ON (s.file_source, s.tag, s.field_name)
  s.*, d.field_name AS nearest_name, levenshtein(upper(s.field_name), upper(d.field_name))::INT AS distance
FROM strays s
LEFT JOIN data_columns d
  ON d.file_source = s.file_source AND d.tag = s.tag AND levenshtein(upper(s.field_name), upper(d.field_name)) <= 2
ORDER BY distance, nearest_name
