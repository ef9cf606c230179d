-- uses: release_entities, distinct_versions
SELECT store_table, version_number, count(*) AS entity_count FROM release_entities GROUP BY ALL
UNION ALL
SELECT 'versions', version_number, 1 FROM distinct_versions
