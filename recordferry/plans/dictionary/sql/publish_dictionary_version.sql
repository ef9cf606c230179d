-- uses: release_counts
SELECT *, max(version_number) FILTER (store_table = 'versions') OVER () AS highest_version
FROM release_counts
WHERE version_number IN (99, 242)
