-- uses: warehouse_sources
SELECT * EXCLUDE (version_number) FROM warehouse_sources WHERE version_number = 242
