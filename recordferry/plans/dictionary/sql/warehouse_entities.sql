-- uses: warehouse_candidates
SELECT DISTINCT ON (row_key) * FROM warehouse_candidates ORDER BY ALL DESC NULLS LAST
