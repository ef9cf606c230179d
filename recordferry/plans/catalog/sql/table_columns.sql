-- uses: cleaned_catalog
SELECT * EXCLUDE (temporal_type) FROM cleaned_catalog WHERE temporal_type <> 'HISTORY_TABLE'
