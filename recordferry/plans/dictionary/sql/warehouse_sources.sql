-- uses: warehouse_source_candidates
SELECT DISTINCT ON (row_key) * FROM warehouse_source_candidates ORDER BY ALL DESC NULLS LAST
