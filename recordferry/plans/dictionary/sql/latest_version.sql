SELECT max(version_number) AS highest_version FROM data_dictionary
