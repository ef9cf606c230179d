-- uses: stage_entities
SELECT * EXCLUDE (version_number) FROM stage_entities WHERE version_number = 242
