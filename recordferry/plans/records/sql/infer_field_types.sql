-- uses: typings
WITH tried AS (
  SELECT file_source, field_name, raw_value, unnest(generate_series(1, 8)) AS preference,
    unnest(['smallint', 'int', 'bigint', 'decimal', 'date', 'time', 'datetime2', 'varchar']) AS kind
  FROM live_records JOIN occurrences USING (change_id)
  WHERE trim(raw_value, ' ') <> ''),
tallies AS (
  SELECT file_source, field_name, count(*) AS value_count, kind AS inferred_type,
    count(typed_value) AS valid_count, preference
  FROM tried JOIN typings ON question IS NOT DISTINCT FROM (raw_value, kind, 38, 10)
  GROUP BY ALL)
SELECT DISTINCT ON (file_source, field_name) * EXCLUDE (preference) FROM tallies
WHERE 10 * valid_count >= 9 * value_count
ORDER BY preference
