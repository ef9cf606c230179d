-- uses: column_occurrences
SELECT * FROM column_occurrences WHERE raw_value IS NOT NULL AND (is_child OR occurrence = 1)
