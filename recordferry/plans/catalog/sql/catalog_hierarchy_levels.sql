-- uses: table_columns
WITH RECURSIVE named AS (
  SELECT *, (database_name, schema_name, table_name) AS node, ends_with(type_name, 'IDENTITY') AS is_key
  FROM table_columns),
links AS (
  SELECT DISTINCT c.node, p.node AS parent FROM named c JOIN named p USING (database_name, column_name)
  WHERE p.is_key AND NOT c.is_key AND c.node <> p.node),
ancestors(node, ancestor) AS (
  FROM links UNION SELECT a.node, l.parent FROM ancestors a JOIN links l ON l.node = a.ancestor),
stuck AS (SELECT node FROM ancestors WHERE ancestor IN (SELECT node FROM ancestors WHERE node = ancestor)),
depths(node, depth) AS (
  SELECT node, 0 FROM named ANTI JOIN stuck USING (node)
  UNION SELECT l.node, depth + 1 FROM depths d JOIN (FROM links ANTI JOIN stuck USING (node)) l ON l.parent = d.node)
SELECT database_name, schema_name, table_name,
  (SELECT count(*)::INT FROM links l WHERE l.node = t.node) AS parent_count,
  (SELECT max(depth) FROM depths d WHERE d.node = t.node) AS load_level
FROM (SELECT DISTINCT database_name, schema_name, table_name, node FROM named) t
