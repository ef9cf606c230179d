-- uses: latest_changes, occurrences, stage_columns
-- Every value that a stage table holds.
SELECT * FROM latest_changes
JOIN stage_columns ON source = file_source || if(is_history, '_HIST', '')
JOIN occurrences USING (change_id, field_name)
WHERE raw_value IS NOT NULL AND (occurrence = 1 OR ends_with(stage_table, '_REOCCUR'))
