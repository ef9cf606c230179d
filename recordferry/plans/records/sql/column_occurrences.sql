-- uses: live_records, occurrences, data_columns
SELECT * FROM live_records JOIN occurrences USING (change_id) JOIN data_columns USING (file_source, tag, field_name)
