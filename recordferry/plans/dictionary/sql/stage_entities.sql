-- uses: numbered_stage_columns
SELECT * EXCLUDE ("position") FROM numbered_stage_columns
QUALIFY "position" = max("position") OVER (PARTITION BY row_key)
