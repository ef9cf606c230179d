-- uses: single_table_candidates
SELECT row_key, stage_table_name, stage_column_name, stage_easy_data_type FROM single_table_candidates
