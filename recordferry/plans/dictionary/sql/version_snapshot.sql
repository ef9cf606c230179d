SELECT * FROM data_dictionary WHERE is_current AND source_environment = 'LEGACY'
