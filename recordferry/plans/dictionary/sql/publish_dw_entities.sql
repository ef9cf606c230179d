-- uses: warehouse_entities
SELECT * EXCLUDE (version_number) FROM warehouse_entities WHERE version_number = 242
