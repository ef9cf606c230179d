-- uses: latest_changes
SELECT * EXCLUDE (field_pairs) FROM latest_changes WHERE NOT source_deleted
