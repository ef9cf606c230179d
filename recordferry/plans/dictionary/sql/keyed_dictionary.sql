-- Dictionary rows with their warehouse row key.
SELECT *, concat(version_number, '-', file_source, '-', table_name, '-', printf('%03d', sequence_number)) AS row_key
FROM data_dictionary
