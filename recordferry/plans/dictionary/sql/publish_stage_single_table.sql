-- uses: single_table_candidates
SELECT DISTINCT ON (row_key) * EXCLUDE (version_number) FROM single_table_candidates
WHERE version_number = 242
ORDER BY ALL DESC NULLS LAST
