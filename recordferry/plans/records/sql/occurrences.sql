-- Every occurrence of every field of every change.
SELECT change_id, pair.name AS field_name, pair.value AS raw_value,
  (row_number() OVER (PARTITION BY change_id, pair.name ORDER BY place))::INT AS occurrence
FROM (SELECT DISTINCT change_id, unnest(field_pairs) AS pair, generate_subscripts(field_pairs, 1) AS place
      FROM legacy_records)
WHERE pair.name IS NOT NULL
