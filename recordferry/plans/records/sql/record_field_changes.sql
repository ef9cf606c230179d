-- uses: occurrences
WITH steps AS (
  SELECT *, if(source_deleted, NULL, change_id) AS new_image, lag(new_image) OVER history AS old_image
  FROM (SELECT DISTINCT * EXCLUDE (field_pairs) FROM legacy_records)
  WINDOW history AS (PARTITION BY file_source, is_history, record_key ORDER BY modification_count, change_id)
  QUALIFY row_number() OVER history > 1),
old_values AS (
  SELECT s.change_id, field_name, occurrence, raw_value AS old_value
  FROM steps s JOIN occurrences o ON o.change_id = old_image),
new_values AS (
  SELECT s.change_id, field_name, occurrence, raw_value AS new_value
  FROM steps s JOIN occurrences o ON o.change_id = new_image)
SELECT change_id, field_name, occurrence, file_source, is_history, record_key, old_value, new_value, modify_id
FROM old_values FULL JOIN new_values USING (change_id, field_name, occurrence) JOIN steps USING (change_id)
WHERE old_value IS DISTINCT FROM new_value
