-- uses: model_uses
SELECT file_source, column_name, java_name, java_data_type AS data_type, column_length, decimal_places,
  max(occurs) OVER field AS occurs
FROM model_uses
WINDOW field AS (PARTITION BY file_source, column_name)
QUALIFY row_key = min(row_key) OVER field
