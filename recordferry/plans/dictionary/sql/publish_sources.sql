-- uses: source_entities
SELECT * EXCLUDE (version_number) FROM source_entities WHERE version_number = 242
