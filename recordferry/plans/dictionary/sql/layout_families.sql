-- uses: similar_layouts
WITH RECURSIVE links(a, b) AS (
  SELECT file_a, file_b FROM similar_layouts UNION ALL SELECT file_b, file_a FROM similar_layouts),
reached(file_source, other) AS (
  SELECT file_source, file_source FROM file_fields
  UNION SELECT file_source, b FROM reached JOIN links ON a = other)
SELECT file_source, min(other) AS family, count(DISTINCT other) AS family_size FROM reached GROUP BY ALL
