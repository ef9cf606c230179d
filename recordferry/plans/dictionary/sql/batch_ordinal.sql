-- uses: numbered_stage_columns
SELECT version_number, row_key, "position", sequence_number FROM numbered_stage_columns
