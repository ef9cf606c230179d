-- The versions, numbered in order.
SELECT version_number, row_number() OVER (ORDER BY version_number) AS step FROM data_dictionary GROUP BY version_number
