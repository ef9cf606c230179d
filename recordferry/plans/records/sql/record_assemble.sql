WITH slots AS (
  SELECT DISTINCT ON (l_orderkey, l_linenumber) l_orderkey, l_linenumber, l_partkey, l_suppkey FROM lineitem
  WHERE l_linenumber BETWEEN 1 AND 32767 ORDER BY ALL DESC NULLS LAST),
lists AS (
  SELECT l_orderkey, list(l_partkey ORDER BY l_linenumber) AS parts, list(l_suppkey ORDER BY l_linenumber) AS suppliers
  FROM (SELECT l_orderkey, unnest(generate_series(1, max(l_linenumber))) AS l_linenumber FROM slots GROUP BY l_orderkey)
  LEFT JOIN slots USING (l_orderkey, l_linenumber)
  GROUP BY l_orderkey)
SELECT o_orderkey AS record_key, o_orderstatus AS record_type,
  coalesce(parts, []) AS part_keys, coalesce(suppliers, []) AS supplier_keys
FROM orders LEFT JOIN lists ON l_orderkey = o_orderkey
