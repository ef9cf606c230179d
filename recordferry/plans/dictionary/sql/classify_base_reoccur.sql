-- uses: stage_items
SELECT * EXCLUDE (version_number) FROM stage_items WHERE version_number = 242
