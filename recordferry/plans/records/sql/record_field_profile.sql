-- uses: live_records, occurrences
SELECT file_source, field_name, count(DISTINCT change_id) AS record_count, count(*) AS occurrence_count,
  count(*) - count(raw_value) AS null_count, max(occurrence) AS max_occurrences,
  count(DISTINCT raw_value) AS distinct_values, max(len(raw_value))::INT AS max_length,
  first(raw_value ORDER BY times DESC, raw_value) AS top_value
FROM (SELECT *, count(raw_value) OVER (PARTITION BY file_source, field_name, raw_value) AS times
      FROM live_records JOIN occurrences USING (change_id))
GROUP BY ALL
