-- uses: cleaned_catalog
SELECT database_name, schema_name, table_name, ordinal_position, type_name,
  CASE WHEN regexp_full_match(type_name, 'NVARCHAR.*') THEN 'String'
    WHEN regexp_full_match(type_name, '.*(INT|IDENTITY)') THEN 'Integer'
    WHEN regexp_full_match(type_name, 'DATETIME.*') THEN 'Datetime'
    WHEN regexp_full_match(type_name, '(NUMERIC|DECIMAL).*') THEN 'NUMERIC'
    WHEN regexp_full_match(type_name, '(SMALL)?MONEY.*') THEN 'Float'
    WHEN regexp_full_match(type_name, 'N?CHAR.*') THEN 'Character'
    WHEN regexp_full_match(type_name, 'VARCHAR.*|NAME') THEN 'String'
    WHEN type_name = 'FLAG' THEN 'Boolean'
    WHEN type_name = 'UNIQUEIDENTIFIER' THEN 'Guid'
    ELSE type_name END AS data_type
FROM cleaned_catalog
