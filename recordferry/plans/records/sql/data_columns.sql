-- uses: layout_versions
SELECT * EXCLUDE (record_type) FROM layout_versions WHERE version_number = 242 AND is_data
