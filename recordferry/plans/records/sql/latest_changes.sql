SELECT *, coalesce(nullif(nullif(record_type, 'Blank Rectype'), 'No Rectype'), '') AS tag
FROM legacy_records
QUALIFY row_number() OVER (
  PARTITION BY file_source, is_history, record_key ORDER BY modification_count DESC, change_id DESC) = 1
