-- uses: placements, mapped_values
WITH reach AS (
  SELECT change_id, file_source, is_history, record_key, modification_count, field_name, max(occurrence) AS highest
  FROM mapped_values SEMI JOIN (FROM placements WHERE status = 'routed') USING (change_id)
  GROUP BY ALL),
fields AS (
  SELECT reach.*, list(raw_value ORDER BY occurrence) AS field_values
  FROM reach JOIN occurrences USING (change_id, field_name) WHERE occurrence <= highest GROUP BY ALL)
SELECT file_source, is_history, record_key, field_name, field_values,
  max(field_values[1]) FILTER (field_name = file_source || '_TAG') OVER (PARTITION BY change_id) AS record_tag,
  modification_count
FROM fields
