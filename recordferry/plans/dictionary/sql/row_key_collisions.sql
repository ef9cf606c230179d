-- uses: union_current_history, group_distinct, single_table_candidates
-- uses: warehouse_candidates, warehouse_source_candidates
WITH claims AS (
  SELECT 'sources' AS store_table, version_number, file_source AS row_key
  FROM (SELECT DISTINCT * EXCLUDE (branch) FROM union_current_history)
  UNION ALL SELECT 'stage_entities', version_number, row_key FROM group_distinct
  UNION ALL SELECT 'stage_single_table', version_number, row_key FROM (SELECT DISTINCT * FROM single_table_candidates)
  UNION ALL SELECT 'dw_entities', version_number, row_key FROM (SELECT DISTINCT * FROM warehouse_candidates)
  UNION ALL SELECT 'dw_sources', version_number, row_key FROM (SELECT DISTINCT * FROM warehouse_source_candidates))
SELECT store_table, row_key, count(*) AS candidate_count FROM claims
WHERE version_number = 242
GROUP BY ALL HAVING count(*) > 1
