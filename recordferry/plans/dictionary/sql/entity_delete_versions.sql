-- uses: release_counts
SELECT 'from' AS mode, * FROM release_counts WHERE store_table <> 'sources' AND version_number < 242
UNION ALL
SELECT 'exact', * FROM release_counts WHERE store_table <> 'sources' AND version_number <> 242
