-- uses: latest_changes
SELECT file_source, is_history, record_key, change_id, record_type, modification_count, modify_ts,
  coalesce(len(field_pairs), 0)::INT AS pair_count, change_count
FROM latest_changes
JOIN (SELECT file_source, is_history, record_key, count(DISTINCT change_id) AS change_count
      FROM legacy_records GROUP BY ALL) USING (file_source, is_history, record_key)
WHERE NOT source_deleted
